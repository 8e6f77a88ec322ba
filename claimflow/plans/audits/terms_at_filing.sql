WITH accepted AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(committed_at))::DATE AS committed_on
    FROM policy_changes
    WHERE policy_no IS NOT NULL AND operation IN ('insert', 'update', 'delete')
), filed AS (
    SELECT c.*,
        (SELECT max(change_no) FROM accepted a
         WHERE a.policy_no = c.policy_no AND committed_on <= c.claim_date) AS change_no,
        (SELECT max(change_no) FROM accepted a WHERE a.policy_no = c.policy_no) AS last_change_no
    FROM silver_claims c
), terms AS (
    SELECT policy_no, change_no, pol_eff_date, pol_expiry_date, sum_insured
    FROM accepted WHERE operation != 'delete'
    UNION ALL
    SELECT policy_no, NULL, pol_eff_date, pol_expiry_date, sum_insured FROM policies
)
SELECT claim_no, f.policy_no, t.policy_no IS NOT NULL AS policy_found, f.change_no, sum_insured,
    if(claim_date BETWEEN pol_eff_date AND pol_expiry_date, 'VALID', 'NOT VALID') AS valid_date,
    if(total <= sum_insured, 'claim value in the range of premium', 'claim value more than premium')
        AS valid_amount,
    last_change_no IS DISTINCT FROM f.change_no AS changed_later
FROM filed f
LEFT JOIN terms t ON t.policy_no = f.policy_no AND t.change_no IS NOT DISTINCT FROM f.change_no

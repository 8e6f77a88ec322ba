-- Premiums and losses per make and first year of cover.
WITH covers AS (
    SELECT *, CAST(year(pol_eff_date) AS INTEGER) AS policy_year FROM silver_policies
)
SELECT earned.make, earned.policy_year, policy_rows, premiums,
    coalesce(claim_rows, 0) AS claim_rows, coalesce(paid.losses, 0) AS losses,
    CAST(coalesce(paid.losses, 0) AS DOUBLE) / nullif(premiums, 0) AS loss_ratio
FROM (
    SELECT make, policy_year, count(*) AS policy_rows, coalesce(sum(premium), 0) AS premiums
    FROM covers GROUP BY make, policy_year
) AS earned
LEFT JOIN (
    SELECT make, policy_year, count(*) AS claim_rows, sum(total) AS losses
    FROM claims JOIN (SELECT DISTINCT policy_no, make, policy_year FROM covers) USING (policy_no)
    GROUP BY make, policy_year
) AS paid
    ON earned.make IS NOT DISTINCT FROM paid.make
    AND earned.policy_year IS NOT DISTINCT FROM paid.policy_year

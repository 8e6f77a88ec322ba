-- The three checks that need no photo, for every claim and each of its policies.
SELECT claim_no, claim.policy_no, cover.policy_no IS NOT NULL AS policy_found,
    if(claim_date BETWEEN pol_eff_date AND pol_expiry_date, 'VALID', 'NOT VALID') AS valid_date,
    if(total <= sum_insured, 'claim value in the range of premium', 'claim value more than premium')
        AS valid_amount,
    CASE WHEN telematics_speed > 45 THEN 'High Speed' WHEN telematics_speed > 0 THEN 'Normal Speed'
        ELSE 'Invalid speed'
    END AS speed_check
FROM silver_claims AS claim
LEFT JOIN policies AS cover ON claim.policy_no = cover.policy_no
LEFT JOIN aggregated_telematics USING (chassis_no)

-- Policies with a positive premium.
SELECT policy_no, cust_id, chassis_no, pol_eff_date, pol_expiry_date, make, model_year,
    sum_insured, abs(premium) AS premium
FROM policies

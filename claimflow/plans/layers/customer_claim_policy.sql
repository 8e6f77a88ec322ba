-- The main columns of the insured claims.
SELECT claim_no, claim_date, severity, total, policy_no, cust_id, chassis_no, pol_eff_date,
    pol_expiry_date, sum_insured, premium, customer_id, firstname, lastname, borough, address
FROM insured_claims

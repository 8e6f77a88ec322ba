-- The main columns of the rules' input.
SELECT claim_no, policy_no, customer_id, chassis_no, claim_date, severity, total, pol_eff_date,
    pol_expiry_date, sum_insured, telematics_speed, image_path, image_id, "label", score
FROM rule_inputs

-- The results of the as_coded rules, once per claim and photo.
SELECT claim_no, policy_no, customer_id, image_path, valid_date, valid_amount,
    reported_severity_check, speed_check, fund_release
FROM rule_set_results
WHERE rule_set = 'as_coded'

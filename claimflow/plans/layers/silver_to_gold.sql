-- The main columns of the enriched claims.
SELECT claim_no, policy_no, customer_id, chassis_no, claim_date, total, premium, lastname, address,
    latitude, longitude, telematics_speed, telematics_latitude, telematics_longitude
FROM enriched_claims

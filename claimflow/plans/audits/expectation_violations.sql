-- One row per input row and expectation that it fails.
SELECT 'telemetry' AS table_name, 'valid_coordinates' AS expectation,
    latitude IS NULL OR longitude IS NULL AS has_null, chassis_no AS clue
FROM telemetry
WHERE (latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180) IS NOT TRUE
UNION ALL
SELECT 'policies', 'valid_policy_no', true, chassis_no FROM policies WHERE policy_no IS NULL
UNION ALL
SELECT 'claims', 'valid_claim_number', true, policy_no FROM claims WHERE claim_no IS NULL
UNION ALL
SELECT 'claims', 'valid_incident_hour', "hour" IS NULL, policy_no FROM claims
WHERE "hour" IS NULL OR "hour" < 0 OR "hour" > 23
UNION ALL
SELECT 'customers', 'valid_customer_id', true, "name" FROM customers WHERE customer_id IS NULL

-- Business keys with several rows, and how many different rows those are.
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT whole) AS versions
FROM (
    SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, to_json(r) AS whole
    FROM (SELECT * EXCLUDE (_rescued_data) FROM customers) AS r
    UNION ALL
    SELECT 'policies', policy_no, to_json(r)
    FROM (SELECT * EXCLUDE (_rescued_data) FROM policies) AS r
    UNION ALL
    SELECT 'claims', claim_no, to_json(r)
    FROM (SELECT * EXCLUDE (_rescued_data) FROM claims) AS r
)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1

-- The size and the total of each of the ten reports for the current reporting period.
WITH inside AS (
    SELECT *, if(severity IS NULL, 0.00, 1.00) AS rated FROM adjudicated_rows
    WHERE claim_date > DATE '2021-05-01' AND claim_date < DATE '2025-08-16'
),
damage AS (
    SELECT "type", unnest([sum(injury), sum(property) + sum(vehicle)]) AS amount
    FROM adjudicated_rows
    WHERE claim_date BETWEEN DATE '2021-05-01' AND DATE '2025-08-16'
    GROUP BY "type"
)
SELECT 'damage_by_type' AS report, count(*) AS row_count, sum(amount) AS total FROM damage
UNION ALL SELECT 'loss_by_incident_type', count(DISTINCT ["type"]), sum(amount) FROM damage
UNION ALL SELECT 'claims_by_type', count(DISTINCT ["type"]), sum(rated) FROM inside
UNION ALL SELECT 'claims_summary', count(DISTINCT ["type", severity]), sum(rated) FROM inside
UNION ALL SELECT 'claims_by_hour', count(*), CAST(sum(incidents) AS BIGINT) FROM claims_by_hour
UNION ALL SELECT 'claims_by_zip', count(*), CAST(sum("count") AS BIGINT) FROM claims_by_zip
UNION ALL SELECT 'claims_by_vehicle', count(*), CAST(sum("count") AS BIGINT) FROM claims_by_vehicle
UNION ALL
SELECT 'claims_by_model_year', count(*), CAST(sum("count") AS BIGINT) FROM claims_by_model_year
UNION ALL
SELECT 'claims_by_driver_age', count(*), CAST(sum("count") AS BIGINT) FROM claims_by_driver_age
UNION ALL
SELECT 'loss_ratios', 1, sum(total) FROM silver_claims
WHERE claim_date BETWEEN DATE '2021-05-01' AND DATE '2025-08-16'

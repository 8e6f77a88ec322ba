-- Rows with a severity per incident type, strictly inside the default period.
SELECT "type", count(severity) AS claim_count
FROM adjudicated_rows
WHERE claim_date > DATE '2015-01-01' AND claim_date < DATE '2025-08-16'
GROUP BY "type"

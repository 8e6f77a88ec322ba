-- Rows with a severity per incident type and severity, strictly inside the default period.
SELECT "type" AS incident_type, severity AS incident_severity, count(severity) AS count_severity
FROM adjudicated_rows
WHERE claim_date > DATE '2015-01-01' AND claim_date < DATE '2024-05-04'
GROUP BY "type", severity

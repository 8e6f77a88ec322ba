-- For each value of each default filter, the rows that pass the other two.
WITH flagged AS (
    SELECT *, "type" = 'Multi-vehicle Collision' AS by_type, severity = 'Total Loss' AS by_severity,
        claim_date > DATE '2015-01-01' AND claim_date < DATE '2024-05-04' AS by_date
    FROM adjudicated_rows
)
SELECT 'type' AS facet, "type" AS facet_value,
    count(*) FILTER (WHERE by_severity AND by_date) AS matching
FROM flagged GROUP BY "type"
UNION ALL
SELECT 'severity', severity, count(*) FILTER (WHERE by_type AND by_date)
FROM flagged GROUP BY severity
UNION ALL
SELECT 'claim_date', CAST(claim_date AS VARCHAR), count(*) FILTER (WHERE by_type AND by_severity)
FROM flagged GROUP BY claim_date

-- Rows per plausible age.
SELECT age AS driver_age, count(*) AS "count"
FROM adjudicated_rows
WHERE age BETWEEN 14 AND 109
GROUP BY age

-- Rows per model year.
SELECT model_year, count(*) AS "count" FROM adjudicated_rows GROUP BY model_year

-- Rows per make and model year.
SELECT make, model_year, count(*) AS "count" FROM adjudicated_rows GROUP BY make, model_year

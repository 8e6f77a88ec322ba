-- Zip codes ranked from the fewest claims up.
SELECT zip_code, count(*) AS "count",
    CAST(row_number() OVER (ORDER BY count(*), zip_code NULLS FIRST) AS INTEGER) AS "position"
FROM insured_claims
WHERE borough IS NOT NULL
GROUP BY zip_code

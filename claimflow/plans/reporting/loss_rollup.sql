-- Claims and losses by year, type and severity, with subtotals.
SELECT CAST(3 - grouping(claim_year) - grouping("type") - grouping(severity) AS INTEGER) AS depth,
    claim_year, "type", severity, count(*) AS claim_count, sum(injury) AS injury_amount,
    sum(property) AS property_amount, sum(vehicle) AS vehicle_amount
FROM (SELECT *, CAST(year(claim_date) AS INTEGER) AS claim_year FROM insured_claims)
WHERE borough IS NOT NULL
GROUP BY ROLLUP (claim_year, "type", severity)

-- Rows, claims and money by year and by the decisions of the two rule sets.
SELECT CAST(year(claim_date) AS INTEGER) AS claim_year,
    if(coded_releases, 'release funds', 'claim needs more investigation') AS as_coded,
    if(documented_releases, 'release funds', 'claim needs more investigation') AS as_documented,
    count(*) AS insight_rows, count(DISTINCT claim_no) AS claim_count, sum(total) AS amount
FROM checked_rows
GROUP BY 1, 2, 3

-- One decision per claim: released only if all its rows are.
SELECT claim_no, count(DISTINCT image_path) AS photos, count(*) AS insight_rows,
    count(*) FILTER (WHERE documented_releases) AS released_rows,
    if(bool_and(documented_releases), 'release funds', 'claim needs more investigation')
        AS fund_release,
    max(total) AS amount
FROM checked_rows
GROUP BY claim_no

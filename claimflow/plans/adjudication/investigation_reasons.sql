-- Per check, the claims that fail it and those that fail nothing else.
WITH failures AS (
    SELECT claim_no, 'valid_date' AS check_name FROM checked_rows WHERE NOT in_term
    UNION SELECT claim_no, 'valid_amount' FROM checked_rows WHERE NOT amount_ok
    UNION SELECT claim_no, 'reported_severity_check' FROM checked_rows WHERE NOT severity_ok
    UNION SELECT claim_no, 'speed_check' FROM checked_rows WHERE NOT speed_ok
)
SELECT check_name, count(claim_no) AS failing_claims, count(*) FILTER (WHERE alone) AS sole_claims,
    coalesce(sum(amount) FILTER (WHERE alone), 0) AS sole_amount
FROM (VALUES ('valid_date'), ('valid_amount'), ('reported_severity_check'), ('speed_check'))
    AS checks (check_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY claim_no) = 1 AS alone FROM failures)
    USING (check_name)
LEFT JOIN claim_decisions USING (claim_no)
GROUP BY check_name

-- The twenty largest held claims of each borough.
SELECT borough,
    CAST(row_number() OVER (PARTITION BY borough ORDER BY max(total) DESC NULLS LAST, claim_no)
        AS INTEGER) AS "position",
    claim_no,
    max(total) AS amount,
    concat_ws(',',
        if(bool_or(NOT in_term), 'valid_date', NULL),
        if(bool_or(NOT amount_ok), 'valid_amount', NULL),
        if(bool_or(NOT severity_ok), 'reported_severity_check', NULL),
        if(bool_or(NOT speed_ok), 'speed_check', NULL)) AS failed_checks
FROM checked_rows
WHERE NOT documented_releases
GROUP BY borough, claim_no
QUALIFY "position" <= 20

-- The five result texts of each row under each of the two standard rule sets.
SELECT *,
    if(date_ok, 'VALID', 'NOT VALID') AS valid_date,
    if(amount_ok, 'claim value in the range of premium', 'claim value more than premium')
        AS valid_amount,
    if(severity_ok, 'Severity matches the report', 'Severity does not match')
        AS reported_severity_check,
    CASE WHEN speed_ok THEN 'Normal Speed' WHEN telematics_speed > 45 THEN 'High Speed'
        ELSE 'Invalid speed'
    END AS speed_check,
    if(releases, 'release funds', 'claim needs more investigation') AS fund_release
FROM (
    SELECT *, 'as_coded' AS rule_set, after_term AS date_ok, coded_releases AS releases
    FROM checked_rows
    UNION ALL
    SELECT *, 'as_documented', in_term, documented_releases FROM checked_rows
)

-- Claims with their three dates parsed.
SELECT
    claim_no,
    policy_no,
    CAST(CASE
        WHEN filed LIKE '0000%' THEN NULL
        WHEN regexp_full_match(filed, '\d{4}') THEN try_strptime(filed, '%Y')
        WHEN regexp_full_match(filed, '\d{4}-\d\d?') THEN try_strptime(filed, '%Y-%m')
        ELSE try_strptime(regexp_extract(filed, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1), '%Y-%m-%d')
    END AS DATE) AS claim_date,
    CASE WHEN regexp_full_match("date", '\d{4}-\d\d-\d\d') AND "date" NOT LIKE '0000%'
        THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE)
    END AS "date",
    CASE WHEN regexp_full_match(license_issue_date, '\d\d-\d\d-\d{4}')
            AND license_issue_date NOT LIKE '%0000'
        THEN CAST(try_strptime(license_issue_date, '%d-%m-%Y') AS DATE)
    END AS license_issue_date,
    "hour", age, "type", severity, injury, property, vehicle, total
FROM (SELECT *, regexp_replace(claim_date, '^\s+|\s+$', '', 'g') AS filed FROM claims)

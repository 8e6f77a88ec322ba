-- Readings with the event time parsed; any other spelling than the exact one gives null.
SELECT
    chassis_no,
    CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
            AND event_timestamp NOT LIKE '0000%'
        THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S')
    END AS event_timestamp,
    speed, latitude, longitude
FROM telemetry

-- Decoded broker records with the time at which they were sent, if that can be read.
SELECT *,
    CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
            AND event_timestamp NOT LIKE '0000%'
        THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S')
    END AS sent
FROM decoded_messages

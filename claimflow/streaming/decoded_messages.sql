-- Each broker record once, with how often it was delivered and the reading that it holds.
SELECT shard, message_offset, broker_time, deliveries, body IS NULL AS malformed,
    if(json_type(body, '$.chassis_no') = 'VARCHAR', body ->> '$.chassis_no', NULL) AS chassis_no,
    if(json_type(body, '$.event_timestamp') = 'VARCHAR', body ->> '$.event_timestamp', NULL)
        AS event_timestamp,
    numbers[1] AS speed, numbers[2] AS latitude, numbers[3] AS longitude
FROM (
    SELECT *, list_transform(
        json_extract_string(body, ['$.speed', '$.latitude', '$.longitude']),
        lambda member: CASE WHEN regexp_full_match(member, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(member AS DOUBLE)
        END) AS numbers
    FROM (
        SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', payload, NULL) AS body
        FROM (
            SELECT shard, message_offset, timezone('UTC', broker_time) AS broker_time,
                TRY(decode("value")) AS payload, count(*) AS deliveries
            FROM telemetry_messages
            GROUP BY ALL
        )
    )
)

-- Deliveries, records, malformed and late records per shard and broker hour.
SELECT shard, date_trunc('hour', broker_time) AS hour_start,
    CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS records,
    count(*) FILTER (WHERE malformed) AS malformed, count(*) FILTER (WHERE delay > 600) AS late,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, date_diff('second', sent, date_trunc('second', broker_time)) AS delay
    FROM timed_messages
)
GROUP BY 1, 2

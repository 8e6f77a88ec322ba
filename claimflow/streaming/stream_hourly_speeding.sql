-- The vehicle hours with at least one speed above the limit.
SELECT chassis_no, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS readings,
    count(*) FILTER (WHERE speed > 45) AS high_readings, avg(speed) AS mean_speed,
    max(speed) AS max_speed
FROM silver_telemetry
WHERE chassis_no IS NOT NULL AND event_timestamp IS NOT NULL AND NOT isnan(speed)
GROUP BY 1, 2
HAVING max(speed) > 45

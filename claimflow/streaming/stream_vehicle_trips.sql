-- Trips: a new one starts wherever a vehicle is silent for more than ten minutes.
SELECT *,
    CASE WHEN mean_speed > 45 THEN 'High Speed' WHEN mean_speed > 0 THEN 'Normal Speed'
        ELSE 'Invalid speed'
    END AS speed_check
FROM (
    SELECT chassis_no, min(sent) AS trip_start, max(sent) AS trip_end, count(*) AS readings,
        avg(speed) FILTER (WHERE NOT isnan(speed)) AS mean_speed
    FROM (
        SELECT *, count(*) FILTER (WHERE silence > INTERVAL 600 SECOND)
            OVER (PARTITION BY chassis_no ORDER BY sent) AS trip
        FROM (
            SELECT *, sent - lag(sent) OVER (PARTITION BY chassis_no ORDER BY sent) AS silence
            FROM timed_messages
            WHERE chassis_no IS NOT NULL AND sent IS NOT NULL
        )
    )
    GROUP BY chassis_no, trip
)

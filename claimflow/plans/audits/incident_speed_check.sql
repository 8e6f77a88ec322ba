-- Each claim's readings in the hour of its incident, found by a plain range join.
WITH incidents AS (
    SELECT claim_no, policy_no, chassis_no,
        CASE WHEN "hour" BETWEEN 0 AND 23 THEN "date" + to_hours("hour") END AS incident_start
    FROM silver_claims JOIN policies USING (policy_no)
)
SELECT claim_no, policy_no, chassis_no, incident_start, coalesce(readings, 0) AS readings,
    mean_speed, max_speed,
    CASE WHEN mean_speed > 45 THEN 'High Speed' WHEN mean_speed > 0 THEN 'Normal Speed'
        ELSE 'Invalid speed'
    END AS speed_check
FROM incidents
LEFT JOIN (
    SELECT chassis_no, incident_start, count(*) AS readings, avg(speed) AS mean_speed,
        max(speed) AS max_speed
    FROM (SELECT DISTINCT chassis_no, incident_start FROM incidents)
    JOIN silver_telemetry USING (chassis_no)
    WHERE NOT isnan(speed)
        AND event_timestamp >= incident_start AND event_timestamp < incident_start + INTERVAL 1 HOUR
    GROUP BY chassis_no, incident_start
) USING (chassis_no, incident_start)

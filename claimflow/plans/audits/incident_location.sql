-- Each claim's last valid position before the end of its incident hour, and the distance from home.
WITH incidents AS (
    SELECT *,
        CASE WHEN "hour" BETWEEN 0 AND 23 THEN "date" + to_hours("hour" + 1) END AS incident_end,
        CAST(latitude AS DOUBLE) AS home_latitude, CAST(longitude AS DOUBLE) AS home_longitude
    FROM enriched_claims
)
SELECT claim_no, customer_id, chassis_no, seen_at, seen_latitude, seen_longitude,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(seen_latitude - home_latitude) / 2), 2)
        + cos(radians(seen_latitude)) * cos(radians(home_latitude))
            * pow(sin(radians(seen_longitude - home_longitude) / 2), 2)
    )) AS distance_km
FROM incidents
LEFT JOIN (
    SELECT chassis_no, incident_end, event_timestamp AS seen_at, latitude AS seen_latitude,
        longitude AS seen_longitude
    FROM (SELECT DISTINCT chassis_no, incident_end FROM incidents)
    JOIN silver_telemetry USING (chassis_no)
    WHERE event_timestamp < incident_end AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY chassis_no, incident_end
        ORDER BY event_timestamp DESC, latitude DESC, longitude DESC
    ) = 1
) USING (chassis_no, incident_end)

-- Plain means per vehicle over all its readings.
SELECT chassis_no, avg(speed) AS telematics_speed, avg(latitude) AS telematics_latitude,
    avg(longitude) AS telematics_longitude
FROM telemetry
GROUP BY chassis_no

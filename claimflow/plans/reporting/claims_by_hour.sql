-- Incidents and losses per hour of the day.
SELECT "hour" AS incident_hour, count(*) AS incidents, sum(injury) AS liability_amount,
    sum(property) + sum(vehicle) AS property_amount
FROM adjudicated_rows
GROUP BY "hour"

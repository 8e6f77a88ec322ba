-- Both kinds of damage together, and each incident type's share.
SELECT incident_type, sum(amount) AS amount,
    CAST(sum(amount) AS DOUBLE) / nullif(CAST(sum(sum(amount)) OVER () AS DOUBLE), 0) AS "share"
FROM damage_by_type
GROUP BY incident_type

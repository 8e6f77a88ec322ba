-- Liability and property damage per incident type, in the default period with its ends.
SELECT unnest(['liability damage', 'property damage']) AS "type", incident_type,
    unnest([liability_amount, property_amount]) AS amount
FROM (
    SELECT "type" AS incident_type, sum(injury) AS liability_amount,
        sum(property) + sum(vehicle) AS property_amount
    FROM adjudicated_rows
    WHERE claim_date BETWEEN DATE '2015-01-01' AND DATE '2021-05-01'
    GROUP BY "type"
)

-- Insured claims that have a borough, with home coordinates and the vehicle's mean telemetry.
SELECT *
FROM insured_claims
LEFT JOIN gazetteer USING (address)
LEFT JOIN aggregated_telematics USING (chassis_no)
WHERE borough IS NOT NULL

-- Each different address with its number of customer rows and the gazetteer's answer.
SELECT address, count(*) AS customer_rows, latitude, longitude,
    latitude IS NOT NULL AND longitude IS NOT NULL AS resolved
FROM silver_customers
LEFT JOIN gazetteer USING (address)
WHERE address IS NOT NULL
GROUP BY address, latitude, longitude

-- Per cleaned column: the raw values that are null, that cleaning loses, and that it keeps.
SELECT table_name, column_name, everything - given AS missing, given - kept AS lost, kept
FROM (
    SELECT 'telemetry', 'event_timestamp', count(*), count(event_timestamp),
        (SELECT count(event_timestamp) FROM silver_telemetry) FROM telemetry
    UNION ALL SELECT 'claims', 'claim_date', count(*), count(claim_date),
        (SELECT count(claim_date) FROM silver_claims) FROM claims
    UNION ALL SELECT 'claims', 'date', count(*), count("date"),
        (SELECT count("date") FROM silver_claims) FROM claims
    UNION ALL SELECT 'claims', 'license_issue_date', count(*), count(license_issue_date),
        (SELECT count(license_issue_date) FROM silver_claims) FROM claims
    UNION ALL SELECT 'customers', 'date_of_birth', count(*), count(date_of_birth),
        (SELECT count(date_of_birth) FROM silver_customers) FROM customers
    UNION ALL SELECT 'training_images', 'label', count(*), count("path"),
        count(nullif("label", '')) FROM silver_training_images
    UNION ALL SELECT 'claim_images', 'image_name', count(*), count(image_path),
        count(nullif(image_name, '')) FROM silver_claim_images
) AS counts (table_name, column_name, everything, given, kept)

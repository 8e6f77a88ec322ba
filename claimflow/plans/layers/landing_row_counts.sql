-- The size of each landing table, and its rows with fields that the loader could not place.
SELECT 'telemetry' AS table_name, count(*) AS row_count, count(_rescued_data) AS rescued_rows
FROM telemetry
UNION ALL SELECT 'customers', count(*), count(_rescued_data) FROM customers
UNION ALL SELECT 'policies', count(*), count(_rescued_data) FROM policies
UNION ALL SELECT 'claims', count(*), count(_rescued_data) FROM claims

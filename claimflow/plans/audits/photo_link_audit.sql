-- One row per image name and finding.
WITH listed AS (SELECT * FROM claim_images_metadata WHERE image_name IS NOT NULL),
vehicles AS (
    SELECT claim_no, list(chassis_no) AS insured
    FROM claims JOIN policies USING (policy_no)
    WHERE chassis_no IS NOT NULL
    GROUP BY claim_no
),
sizes AS (
    SELECT image_name, coalesce(files, 0) AS file_count, coalesce(lines, 0) AS line_count
    FROM (SELECT image_name, count(*) AS files FROM silver_claim_images GROUP BY image_name)
    FULL JOIN (SELECT image_name, count(*) AS lines FROM listed GROUP BY image_name)
        USING (image_name)
),
findings AS (
    SELECT image_name, 'no metadata' AS finding FROM sizes WHERE line_count = 0
    UNION SELECT image_name, 'no file' FROM sizes WHERE file_count = 0
    UNION SELECT image_name, 'several files' FROM sizes WHERE file_count > 1
    UNION SELECT image_name, 'several claims' FROM listed
        GROUP BY image_name HAVING count(DISTINCT claim_no) > 1
    UNION SELECT image_name, 'unknown claim' FROM listed
        WHERE NOT EXISTS (SELECT 1 FROM claims WHERE claims.claim_no = listed.claim_no)
    UNION SELECT image_name, 'other vehicle' FROM listed JOIN vehicles USING (claim_no)
        WHERE chassis_no IS NOT NULL AND NOT list_contains(insured, chassis_no)
)
SELECT image_name, finding, file_count, line_count FROM findings JOIN sizes USING (image_name)

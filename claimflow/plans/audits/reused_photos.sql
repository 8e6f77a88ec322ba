-- Each claim that rests on a file content which another claim also has, by unambiguous names.
SELECT sha256(content) AS content_sha256, claim_no, min(image_path) AS image_path,
    count(*) OVER (PARTITION BY content) AS claims_sharing
FROM claim_images
JOIN silver_claim_images ON image_path = "path"
JOIN claim_images_metadata USING (image_name)
WHERE claim_no IS NOT NULL AND image_name IN (
    SELECT image_name FROM claim_images JOIN silver_claim_images ON image_path = "path"
    GROUP BY image_name HAVING count(DISTINCT content) = 1
)
GROUP BY content, claim_no
QUALIFY claims_sharing > 1

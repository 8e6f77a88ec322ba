-- The claims that reach the rules, once per photo.
SELECT claim.*
FROM insured_claims AS claim
JOIN claim_images_metadata USING (claim_no)
JOIN silver_claim_images USING (image_name)
WHERE borough IS NOT NULL

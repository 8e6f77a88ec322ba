-- What the rules see: every enriched claim once per scored photo.
SELECT claim.*, image_name, image_path, image_id, "label", score
FROM enriched_claims AS claim
JOIN claim_images_predicted USING (claim_no)

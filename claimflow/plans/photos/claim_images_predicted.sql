-- Claim photos with their prediction, once per metadata line or once without any.
SELECT image_path, image_name, "label", score, image_id, claim_no, chassis_no
FROM silver_claim_images
LEFT JOIN prod_predictions ON "path" = image_path
LEFT JOIN claim_images_metadata USING (image_name)

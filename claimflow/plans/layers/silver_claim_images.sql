-- Claim photos with the name that the metadata files use, or empty text.
SELECT "path" AS image_path, length AS image_size,
    regexp_extract("path", '^.*/(.+?jpg)', 1) AS image_name
FROM claim_images

-- The ten newest training photos.
SELECT CAST(row_number() OVER (ORDER BY modification_time DESC, "path") AS INTEGER) AS "position",
    "path", timezone('UTC', modification_time) AS modification_time, length, "label"
FROM training_images
JOIN silver_training_images USING ("path", length)
QUALIFY "position" <= 10

-- Training photos with the label in their file name, or empty text.
SELECT "path", length,
    regexp_extract(string_split("path", '/')[-1], '^[0-9]+-([A-Za-z]+)( \([0-9]+\))?\.png$', 1)
        AS "label"
FROM training_images

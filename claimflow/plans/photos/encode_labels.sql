-- Each photo's label id, in code point order, and its one-hot target.
SELECT "path", "label", label_id,
    list_transform(range(last_id + 1), lambda i: CAST(CAST(i = label_id AS INTEGER) AS FLOAT))
        AS target
FROM (
    SELECT *, max(label_id) OVER () AS last_id
    FROM (
        SELECT *, CAST(dense_rank() OVER (ORDER BY "label") - 1 AS INTEGER) AS label_id
        FROM silver_training_images
    )
)

-- Accuracy and log loss of each version on the photos whose label it knows.
SELECT model_version, coalesce(photos, 0) AS photos, accuracy, log_loss,
    list_contains(aliases, 'prod') AS is_prod,
    log_loss IS NOT NULL
        AND row_number() OVER (ORDER BY log_loss NULLS LAST, model_version DESC) = 1 AS is_best
FROM damage_models
LEFT JOIN (
    SELECT model_version, count(*) AS photos,
        avg(CAST(guess."label" = truth."label" AS INTEGER)) AS accuracy,
        avg(-ln(greatest(probability, 1e-15))) AS log_loss
    FROM silver_training_images
    JOIN class_probabilities AS truth USING ("path", "label")
    JOIN top_predictions AS guess USING (model_version, "path")
    GROUP BY model_version
) USING (model_version)

-- Training photos with their true and predicted label.
SELECT "path", photo."label", guess."label" AS predicted_label, score
FROM silver_training_images AS photo
LEFT JOIN prod_predictions AS guess USING ("path")

-- Scored photos for every pair of a true and a predicted label that occur.
WITH scored AS (SELECT * FROM damage_predictions WHERE predicted_label IS NOT NULL)
SELECT "label", predicted_label, count("path") AS photos
FROM (
    SELECT "label", unnest((SELECT list(DISTINCT predicted_label) FROM scored)) AS predicted_label
    FROM (SELECT DISTINCT "label" FROM scored)
)
LEFT JOIN scored USING ("label", predicted_label)
GROUP BY "label", predicted_label

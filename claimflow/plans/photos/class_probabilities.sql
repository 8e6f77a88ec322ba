-- Each model version's probability of each of its classes, for every usable feature vector.
SELECT model_version, "path", "label", place,
    odds / sum(odds) OVER (PARTITION BY model_version, "path") AS probability
FROM (
    SELECT *, exp(logit - max(logit) OVER (PARTITION BY model_version, "path")) AS odds
    FROM (
        SELECT model_version, "path", entry."label" AS "label", place,
            entry.bias + list_sum(list_transform(
                range(1, 17), lambda i: entry.weights[i] * CAST(features[i] AS DOUBLE))) AS logit
        FROM image_features
        JOIN (
            SELECT model_version, unnest(classes) AS entry, generate_subscripts(classes, 1) AS place
            FROM damage_models
        ) ON len(features) = len(entry.weights)
        WHERE len(list_filter(features, lambda x: isfinite(x))) = 16
    )
)

-- Each model version's most probable class per photo; the first class wins a tie.
SELECT model_version, "path", "label", probability AS score
FROM class_probabilities
QUALIFY row_number() OVER (PARTITION BY model_version, "path" ORDER BY probability DESC, place) = 1

-- Rows and claims by the labels and decisions that the prod and the newest model lead to.
SELECT checked."label" AS prod_label, newest."label" AS new_label,
    if(documented_releases, 'release funds', 'claim needs more investigation') AS prod_release,
    if(in_term AND amount_ok AND speed_ok AND newest."label" = expected_label,
        'release funds', 'claim needs more investigation') AS new_release,
    count(*) AS insight_rows, count(DISTINCT claim_no) AS claim_count
FROM checked_rows AS checked
LEFT JOIN (
    SELECT * FROM top_predictions
    WHERE model_version = (SELECT max(model_version) FROM damage_models)
) AS newest ON newest."path" = image_path
GROUP BY 1, 2, 3, 4

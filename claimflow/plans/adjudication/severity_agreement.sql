-- How the photos of each reported severity are spread over the predicted labels.
SELECT severity, "label", count(*) AS insight_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY severity) AS "share",
    avg(score) AS mean_score, bool_and(severity_ok) AS agrees
FROM checked_rows
GROUP BY severity, "label"

-- The per-claim decisions, made again under each speed limit.
SELECT speed_limit, count(*) FILTER (WHERE released) AS released_claims,
    count(*) FILTER (WHERE NOT released) AS held_claims,
    coalesce(sum(amount) FILTER (WHERE released), 0) AS released_amount
FROM (SELECT unnest([25, 35, 45, 55, 65]) AS speed_limit)
LEFT JOIN (
    SELECT speed_limit, max(total) AS amount,
        bool_and(in_term AND amount_ok AND severity_ok
            AND coalesce(telematics_speed > 0 AND telematics_speed <= speed_limit, false)
        ) AS released
    FROM (SELECT *, unnest([25, 35, 45, 55, 65]) AS speed_limit FROM checked_rows)
    GROUP BY speed_limit, claim_no
) USING (speed_limit)
GROUP BY speed_limit

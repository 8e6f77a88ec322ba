-- Groups of policyholders, found by passing smaller ids along shared vehicles until none is new.
WITH RECURSIVE reached (cust_id, origin) AS (
    SELECT cust_id, cust_id FROM policies WHERE cust_id IS NOT NULL
    UNION
    SELECT theirs.cust_id, origin
    FROM reached
    JOIN policies AS own ON own.cust_id = reached.cust_id
    JOIN policies AS theirs ON theirs.chassis_no = own.chassis_no
    WHERE theirs.cust_id > origin
),
members AS (SELECT cust_id, min(origin) AS group_id FROM reached GROUP BY cust_id)
SELECT cust_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(filed, 0) AS group_claims
FROM members
LEFT JOIN (
    SELECT group_id, count(DISTINCT claim_no) AS filed
    FROM members JOIN policies USING (cust_id) JOIN claims USING (policy_no)
    GROUP BY group_id
) USING (group_id)

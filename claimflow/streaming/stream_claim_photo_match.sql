-- For every claim number in either table, what has arrived and what is awaited.
SELECT claim_no, coalesce(filings, 0) AS claim_rows, coalesce(pictures, 0) AS photos,
    CASE WHEN filings IS NULL THEN 'waiting for claim' WHEN pictures > 0 THEN 'ready'
        ELSE 'waiting for photos'
    END AS status
FROM (SELECT claim_no, count(*) AS filings FROM claims GROUP BY claim_no)
FULL JOIN (
    SELECT claim_no, count(DISTINCT image_name) AS pictures
    FROM claim_images_metadata GROUP BY claim_no
) USING (claim_no)
WHERE claim_no IS NOT NULL

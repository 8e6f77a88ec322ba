-- The claims that the joins lose, with the first step that loses them.
SELECT * FROM (
    SELECT claim_no, policy_no, total, CASE
        WHEN NOT EXISTS (SELECT 1 FROM policies AS p WHERE p.policy_no = c.policy_no)
            THEN 'no policy'
        WHEN NOT EXISTS (
            SELECT 1 FROM policies AS p JOIN customers ON cust_id = customer_id
            WHERE p.policy_no = c.policy_no
        ) THEN 'no customer'
        WHEN NOT EXISTS (
            SELECT 1 FROM policies AS p JOIN customers ON cust_id = customer_id
            WHERE p.policy_no = c.policy_no AND borough IS NOT NULL
        ) THEN 'no borough'
        WHEN claim_no IS NULL THEN 'no claim number'
        WHEN NOT EXISTS (SELECT 1 FROM claim_images_metadata AS m WHERE m.claim_no = c.claim_no)
            THEN 'no photo listed'
        WHEN NOT EXISTS (
            SELECT 1 FROM claim_images_metadata AS m JOIN silver_claim_images USING (image_name)
            WHERE m.claim_no = c.claim_no
        ) THEN 'no photo file'
    END AS reason
    FROM claims AS c
)
WHERE reason IS NOT NULL

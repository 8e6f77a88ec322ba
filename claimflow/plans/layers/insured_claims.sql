-- All columns of each claim, its policy and the policy's holder.
SELECT *
FROM silver_claims
JOIN silver_policies USING (policy_no)
JOIN silver_customers ON cust_id = customer_id

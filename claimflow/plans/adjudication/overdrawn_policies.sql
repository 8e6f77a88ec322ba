-- Policies whose released claims together exceed the insured sum.
SELECT policy_no, max(sum_insured) AS sum_insured, count(*) AS released_claims,
    sum(amount) AS released_amount, sum(amount) - max(sum_insured) AS excess
FROM (
    SELECT policy_no, max(sum_insured) AS sum_insured, max(total) AS amount
    FROM checked_rows
    WHERE claim_no IN (SELECT claim_no FROM claim_decisions WHERE fund_release = 'release funds')
    GROUP BY policy_no, claim_no
)
GROUP BY policy_no
HAVING sum(amount) > max(sum_insured)

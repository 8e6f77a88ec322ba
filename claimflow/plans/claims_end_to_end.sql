-- What each standard rule set releases and holds.
SELECT rule_set, fund_release, count(*) AS insight_rows, count(DISTINCT claim_no) AS claim_count,
    sum(total) AS amount
FROM rule_set_results
GROUP BY rule_set, fund_release

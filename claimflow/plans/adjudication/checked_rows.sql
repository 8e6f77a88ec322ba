-- The rules' input with the truth of each check, and whether each rule set releases funds.
SELECT *,
    after_term AND amount_ok AND severity_ok AS coded_releases,
    in_term AND amount_ok AND severity_ok AND speed_ok AS documented_releases
FROM (
    SELECT *,
        coalesce(pol_eff_date < claim_date AND pol_expiry_date < claim_date, false) AS after_term,
        coalesce(pol_eff_date <= claim_date AND claim_date <= pol_expiry_date, false) AS in_term,
        coalesce(total <= sum_insured, false) AS amount_ok,
        coalesce("label" = expected_label, false) AS severity_ok,
        coalesce(telematics_speed > 0 AND telematics_speed <= 45, false) AS speed_ok
    FROM rule_inputs
    LEFT JOIN expected_damage USING (severity)
)

-- Losses filed in the default period over the premiums of the policies that overlap it.
SELECT losses, premiums,
    CAST(losses AS DOUBLE) / nullif(premiums, 0) AS loss_ratio,
    CAST(liability_amount AS DOUBLE) / nullif(premiums, 0) AS liability_loss_ratio,
    CAST(property_amount AS DOUBLE) / nullif(premiums, 0) AS property_loss_ratio
FROM (
    SELECT sum(total) AS losses, sum(injury) AS liability_amount,
        sum(property) + sum(vehicle) AS property_amount,
        (
            SELECT sum(premium) FROM silver_policies
            WHERE pol_eff_date <= DATE '2021-05-01' AND pol_expiry_date >= DATE '2015-01-01'
        ) AS premiums
    FROM silver_claims
    WHERE claim_date BETWEEN DATE '2015-01-01' AND DATE '2021-05-01'
)

"""Aggregate rule results (one row per claim and photo) into claim-level decisions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators import rule_sets
from claimflow.operators.enrichment import join_telematics
from claimflow.operators.frames import aggregate_to_rows, alias_columns
from claimflow.operators.rule_sets import CHECKS, RELEASE, SPEED
from claimflow.operators.rules import Rule, apply_rules
from claimflow.operators.skew import join_summary, skew_left_join, group_after_join
from claimflow.runtime import materialize
from claimflow.schemas import MONEY_TOTAL_TYPE


def decide_claims(insights: DataFrame) -> DataFrame:
    """Return one decision per claim number, releasing funds only if all of its rows pass.

    ``amount`` is the claim's maximum total, so duplicate rows never inflate a payment.
    """
    is_released = F.expr(RELEASE.passes)
    return group_after_join(insights, "claim_no").agg(
        *alias_columns(
            photos=F.count_distinct("image_path"),
            insight_rows=F.count("*"),
            released_rows=F.count_if(is_released),
            fund_release=F.when(F.bool_and(is_released), RELEASE.passed).otherwise(
                RELEASE.failed
            ),
            amount=F.max("total"),
        )
    )


def summarize_releases(insights: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, distinct claim count and claimed amount, grouped by ``keys``."""
    return insights.groupBy(*keys).agg(
        *alias_columns(
            insight_rows=F.count("*"),
            claim_count=F.count_distinct("claim_no"),
            amount=F.sum("total").cast(MONEY_TOTAL_TYPE),
        )
    )


def apply_rule_sets(
    df: DataFrame, named_rule_sets: Mapping[str, Iterable[Rule]]
) -> DataFrame:
    """Add each rule set's decision as a column named after the rule set."""
    for name, rules in named_rule_sets.items():
        df = apply_rules(df, rules).withColumnRenamed(RELEASE.name, name)
    return df


def count_hold_reasons(insights: DataFrame) -> DataFrame:
    """Count failing claims per check, plus the count and amount held by that check alone."""
    claims_df = _aggregate_failed_checks(insights, "claim_no")

    def build_metrics(check_name: str) -> list[Column]:
        fails_check = F.array_contains("failures", check_name)
        is_sole_failure = fails_check & (F.size("failures") == 1)
        return alias_columns(
            check_name=F.lit(check_name),
            failing_claims=F.count_if(fails_check),
            sole_claims=F.count_if(is_sole_failure),
            sole_amount=_sum_amount_where(is_sole_failure),
        )

    return aggregate_to_rows(claims_df, (build_metrics(check.name) for check in CHECKS))


def get_largest_held_claims(insights: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` held claims by amount in each borough, with their failed checks.

    Spark applies the limit in every task before the shuffle, so large boroughs do not cause skew.
    """
    held_df = _aggregate_failed_checks(
        insights.filter(f"NOT {RELEASE.passes}"), "borough", "claim_no"
    )
    rank_window = Window.partitionBy("borough").orderBy(
        F.desc_nulls_last("amount"), "claim_no"
    )
    return held_df.select(
        "borough",
        F.row_number().over(rank_window).alias("position"),
        "claim_no",
        "amount",
        F.array_join("failures", ",").alias("failed_checks"),
    ).filter(F.col("position") <= top_n)


def releases_by_speed_limit(insights: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Compute what ``decide_claims`` would release under each speed limit, in a single pass.

    A claim that passes all other checks is released if its maximum speed is within the limit.
    """
    other_checks_sql = " AND ".join(check.passes for check in CHECKS if check != SPEED)
    claims_df = group_after_join(insights, "claim_no").agg(
        *alias_columns(
            eligible=F.bool_and(
                F.expr(f"{other_checks_sql} AND coalesce(telematics_speed > 0, false)")
            ),
            top_speed=F.max("telematics_speed"),
            amount=F.max("total"),
        )
    )

    def build_metrics(limit: int) -> list[Column]:
        is_released = F.col("eligible") & (F.col("top_speed") <= limit)
        return alias_columns(
            speed_limit=F.lit(limit),
            released_claims=F.count_if(is_released),
            held_claims=F.count_if(~is_released),
            released_amount=_sum_amount_where(is_released),
        )

    return aggregate_to_rows(claims_df, map(build_metrics, limits))


def find_overdrawn_policies(insights: DataFrame) -> DataFrame:
    """Return the policies whose total released amount exceeds their maximum sum insured."""
    # Materialize because this is read twice and would recompute all joins behind the rule results.
    charges_df = materialize(
        group_after_join(insights, "claim_no", "policy_no").agg(
            *alias_columns(
                released=F.bool_and(F.expr(RELEASE.passes)),
                amount=F.max("total"),
                sum_insured=F.max("sum_insured"),
            )
        ),
        "charges",
    )
    held_df = charges_df.filter("NOT released").select("claim_no").distinct()
    return (
        join_summary(charges_df.filter("released"), held_df, "claim_no", "left_anti")
        .groupBy("policy_no")
        .agg(
            *alias_columns(
                sum_insured=F.max("sum_insured"),
                released_claims=F.count("*"),
                released_amount=F.sum("amount").cast(MONEY_TOTAL_TYPE),
            )
        )
        .withColumn("excess", F.col("released_amount") - F.col("sum_insured"))
        .filter("excess > 0")
    )


def compare_severities(claims_with_predictions: DataFrame) -> DataFrame:
    """Return the distribution of predicted photo labels for each reported severity."""
    label_stats_df = claims_with_predictions.groupBy(
        "severity", F.col("damage_prediction.label").alias("label")
    ).agg(
        *alias_columns(
            insight_rows=F.count("*"), mean_score=F.avg("damage_prediction.score")
        )
    )
    return label_stats_df.selectExpr(
        "severity",
        "label",
        "insight_rows",
        "insight_rows / sum(insight_rows) OVER (PARTITION BY severity) AS share",
        "mean_score",
        f"{rule_sets.severity_match_sql('severity', 'label')} AS agrees",
    )


def build_policy_terms(policies: DataFrame, telemetry_means: DataFrame) -> DataFrame:
    """Return the policy and vehicle columns required by ``precheck_claims``."""
    return join_telematics(
        policies.filter("policy_no IS NOT NULL"), telemetry_means
    ).selectExpr(
        "policy_no",
        "true AS policy_found",
        "pol_eff_date",
        "pol_expiry_date",
        "sum_insured",
        "telematics_speed",
    )


def precheck_claims(claims: DataFrame, policy_terms: DataFrame) -> DataFrame:
    """Run the three checks that need no photo. A claim without a matching policy fails them all."""
    rules = (
        rule_sets.FILED_WITHIN_TERM,
        rule_sets.WITHIN_SUM_INSURED,
        rule_sets.SPEED_IN_RANGE,
    )
    return apply_rules(
        skew_left_join(claims, policy_terms, "policy_no"), rules
    ).selectExpr(
        "claim_no",
        "policy_no",
        "policy_found IS NOT NULL AS policy_found",
        *(rule.check_name for rule in rules),
    )


def _aggregate_failed_checks(insights: DataFrame, *keys: str) -> DataFrame:
    """Return each group's maximum total and the checks that any row fails, in ``CHECKS`` order."""
    failed_checks_sql = ", ".join(
        f"IF(bool_and({check.passes}), NULL, '{check.name}')" for check in CHECKS
    )
    return group_after_join(insights, *keys).agg(
        *alias_columns(
            amount=F.max("total"),
            failures=F.expr(f"array_compact(array({failed_checks_sql}))"),
        )
    )


def _sum_amount_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast(
        MONEY_TOTAL_TYPE
    )

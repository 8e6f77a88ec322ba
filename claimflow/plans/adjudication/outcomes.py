"""Claim-level decisions, hold reasons, and what-if analyses of alternative rules and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import decisions, rule_sets
from claimflow.operators.models import PROD, get_latest_model
from claimflow.operators.rules import apply_rules
from claimflow.operators.scoring import PREDICTION_COLUMN
from claimflow.plans.book import (
    CLAIM_INPUTS,
    DECISION_INPUTS,
    MODEL_INPUTS,
    PHOTO_INPUTS,
    Book,
)
from claimflow.sources.inputs import Location

DOCUMENTED_RULE_SET = "as_documented"


def claim_decisions(
    spark: SparkSession, inputs: Location, rule_set: str = DOCUMENTED_RULE_SET
) -> DataFrame:
    """Return one payment decision per claim, so claims with multiple photos are not paid twice."""
    return decisions.decide_claims(_compute_insights(spark, inputs, rule_set))


def investigation_reasons(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count the claims that fail each check, and those held by that check alone."""
    return decisions.count_hold_reasons(
        _compute_insights(spark, inputs, DOCUMENTED_RULE_SET)
    )


def investigation_queue(
    spark: SparkSession,
    inputs: Location,
    per_borough: int = 20,
    rule_set: str = DOCUMENTED_RULE_SET,
) -> DataFrame:
    """Return each borough's largest held claims and their failed checks for investigation."""
    return decisions.get_largest_held_claims(
        _compute_insights(spark, inputs, rule_set), per_borough
    )


def overdrawn_policies(
    spark: SparkSession, inputs: Location, rule_set: str = DOCUMENTED_RULE_SET
) -> DataFrame:
    """Find policies whose released claims exceed the sum insured in total but not individually."""
    return decisions.find_overdrawn_policies(_compute_insights(spark, inputs, rule_set))


def speed_limit_what_if(
    spark: SparkSession, inputs: Location, limits: Sequence[int] = (25, 35, 45, 55, 65)
) -> DataFrame:
    """Summarize the claims and amounts that would be released under each speed limit."""
    return decisions.releases_by_speed_limit(
        _compute_insights(spark, inputs, DOCUMENTED_RULE_SET), limits
    )


def rule_set_comparison(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compare the decisions of the two standard rule sets by claim year."""
    claims_df = Book.open(spark, inputs, DECISION_INPUTS).claims_with_predictions()
    decisions_df = decisions.apply_rule_sets(claims_df, rule_sets.RULE_SETS)
    with_year_df = decisions_df.withColumn("claim_year", F.year("claim_date"))
    return decisions.summarize_releases(
        with_year_df, "claim_year", *rule_sets.RULE_SETS
    )


def model_promotion_impact(
    spark: SparkSession, inputs: Location, rule_set: str = DOCUMENTED_RULE_SET
) -> DataFrame:
    """Summarize how promoting the latest model to prod would change photo labels and decisions."""
    book = Book.open(spark, inputs, DECISION_INPUTS)
    models = {
        "prod": get_latest_model(book.models, PROD),
        "new": get_latest_model(book.models),
    }
    df = book.claims_with_predictions(**models)
    for name in models:
        df = df.withColumns(
            {PREDICTION_COLUMN: F.col(name), f"{name}_label": F.col(f"{name}.label")}
        )
        df = decisions.apply_rule_sets(
            df, {f"{name}_release": rule_sets.get_rule_set(rule_set)}
        )
    group_cols = ("prod_label", "new_label", "prod_release", "new_release")
    return decisions.summarize_releases(df, *group_cols).drop("amount")


def severity_agreement(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compare claimant-reported severity with the model's predicted damage."""
    book = Book.open(spark, inputs, (*CLAIM_INPUTS, *PHOTO_INPUTS, *MODEL_INPUTS))
    return decisions.compare_severities(book.claims_with_predictions())


def _compute_insights(
    spark: SparkSession, inputs: Location, rule_set: str
) -> DataFrame:
    rules = rule_sets.get_rule_set(rule_set)
    return apply_rules(
        Book.open(spark, inputs, DECISION_INPUTS).claims_with_predictions(), rules
    )

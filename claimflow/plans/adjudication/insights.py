"""Jobs that evaluate the rules for every claim and photo."""

from pyspark.sql import DataFrame, SparkSession

from claimflow import tables
from claimflow.functions.sql_text import quote_name
from claimflow.operators import rule_sets, rules
from claimflow.operators.rules import Rule
from claimflow.plans.adjudication.rule_store import RuleStore
from claimflow.plans.book import ADJUDICATION_INPUTS, Book
from claimflow.runtime import run_concurrently
from claimflow.sources.inputs import Location
from claimflow.sources.warehouse import Warehouse

STORED_RULE_SET = "stored"


def install_rule_set(warehouse: Warehouse, name: str) -> list[Rule]:
    """Overwrite the rule table with a standard rule set and return the stored active rules.

    Passing ``stored`` as the name leaves the table unchanged, preserving any edits.
    """
    rule_store = RuleStore(warehouse)
    if name != STORED_RULE_SET:
        standard_rules = rule_sets.get_rule_set(name)
        rule_store.create()
        rule_store.add(*standard_rules)
    return rules.load_active_rules(rule_store.read())


def store_insights(
    warehouse: Warehouse, rows: DataFrame, active_rules: list[Rule]
) -> DataFrame:
    """Overwrite ``gold.claim_insights`` with all columns of ``rows`` plus the rule result columns.

    Raises ``RuleError`` and leaves the table unchanged if a rule cannot be evaluated.
    """
    return rules.apply_rules_and_store(
        rows,
        active_rules,
        lambda insights_df: warehouse.replace(tables.CLAIM_INSIGHTS, insights_df),
    )


def claims_with_predictions(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Write the rule input table, with one row per enriched claim and scored photo."""
    claims_df = Book.open(spark, inputs, ADJUDICATION_INPUTS).claims_with_predictions()
    stored_df = Warehouse(spark, output_dir).replace(
        tables.CLAIMS_WITH_PREDICTIONS, claims_df
    )
    key_cols = ("claim_no", "policy_no", "customer_id", "chassis_no")
    claim_cols = ("claim_date", "severity", "total")
    policy_cols = ("pol_eff_date", "pol_expiry_date", "sum_insured", "telematics_speed")
    photo_cols = ("image_path", "image_id", "damage_prediction.*")
    return stored_df.selectExpr(*key_cols, *claim_cols, *policy_cols, *photo_cols)


def adjudicate(
    spark: SparkSession, inputs: Location, rule_set: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a standard rule set, or the ``stored`` rules, to every claim and photo."""
    book = Book.open(spark, inputs, ADJUDICATION_INPUTS)
    warehouse = Warehouse(spark, output_dir)
    active_rules, claims_df = run_concurrently(
        spark,
        lambda: install_rule_set(warehouse, rule_set),
        lambda: warehouse.replace(
            tables.CLAIMS_WITH_PREDICTIONS, book.claims_with_predictions()
        ),
    )
    result_cols = dict.fromkeys(
        quote_name(rule.check_name.lower()) for rule in active_rules
    )
    insights_df = store_insights(warehouse, claims_df, active_rules)
    return insights_df.selectExpr(
        "claim_no", "policy_no", "customer_id", "image_path", *result_cols
    )


def claim_insights(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Apply the ``as_coded`` rules, which require filing after policy expiry and ignore speed."""
    return adjudicate(spark, inputs, "as_coded", output_dir)


def claim_insights_documented(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Apply the ``as_documented`` rules, which require filing within the term and use all four checks."""
    return adjudicate(spark, inputs, "as_documented", output_dir)


def apply_stored_rules(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Apply the active rules from the rule table and return each check's final result."""
    book = Book.open(spark, inputs, (*ADJUDICATION_INPUTS, "claims_rules"))
    active_rules = rules.load_active_rules(book["claims_rules"])
    insights_df = store_insights(
        Warehouse(spark, output_dir), book.claims_with_predictions(), active_rules
    )
    return rules.unpivot_check_results(
        insights_df, active_rules, "claim_no", "image_path"
    )


def rule_dry_run(spark: SparkSession, inputs: Location) -> DataFrame:
    """Evaluate every stored rule, active or not, and count its results without writing decisions."""
    book = Book.open(spark, inputs, (*ADJUDICATION_INPUTS, "claims_rules"))
    return rules.dry_run(
        book.claims_with_predictions(), rules.load_rules(book["claims_rules"])
    )

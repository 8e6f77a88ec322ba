"""Point-in-time audit of claims against the policy terms in effect on their filing date."""

from pyspark.sql import DataFrame, SparkSession

from claimflow import tables
from claimflow.operators import changes, rule_sets
from claimflow.operators.cleaning import clean_policies
from claimflow.operators.rules import apply_rules
from claimflow.plans.book import Book
from claimflow.sources.inputs import Location
from claimflow.sources.warehouse import Warehouse


def terms_at_filing(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Write the policy version history and check claims against the terms as of their filing date.

    This reveals coverage that was extended or increased only after a claim. A claim whose policy
    was unknown or deleted on that date still yields one row, with ``policy_found`` set to false.
    """
    book = Book.open(spark, inputs, ["claims", "policies", "policy_changes"])
    change_log = clean_policies(book["policy_changes"])
    versions = changes.build_version_history(book["policies"], change_log, "policy_no")
    history = Warehouse(spark, output_dir).replace(tables.POLICY_HISTORY, versions)
    claims = book["claims"].select("claim_no", "policy_no", "claim_date", "total")
    with_terms = changes.join_version_as_of(claims, history, "policy_no", "claim_date")
    checks = [rule_sets.FILED_WITHIN_TERM, rule_sets.WITHIN_SUM_INSURED]
    return apply_rules(with_terms, checks).selectExpr(
        "claim_no",
        "policy_no",
        "operation IS NOT NULL AS policy_found",
        "change_no",
        "sum_insured",
        "valid_date",
        "valid_amount",
        "changed_later",
    )

"""Incremental updates to stored claim decisions as new photos arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.operators import enrichment, rule_sets
from claimflow.operators.decisions import decide_claims
from claimflow.operators.rules import apply_rules
from claimflow.operators.skew import join_summary
from claimflow.plans.book import DECISION_INPUTS, Book
from claimflow.runtime import materialize, run_concurrently
from claimflow.sources.inputs import Location
from claimflow.sources.warehouse import Warehouse

_DECISION_SCHEMA = (
    "claim_no string, photos bigint, fund_release string, amount decimal(18,2), "
    "previous_release string, run bigint"
)


def upsert_claim_decisions(
    spark: SparkSession,
    inputs: Location,
    output_dir: str,
    run: int,
    rule_set: str = "as_documented",
) -> DataFrame:
    """Re-adjudicate claims with new photos and upsert the results into the decisions table.

    A claim is stale if it now has more photos than its stored decision used, so the image file, its
    metadata record and the claim can arrive in any order.

    ``run`` is a monotonically increasing run ID, such as the scheduled date as yyyymmdd. Rerunning
    the latest ID is idempotent. Speeds come from the gold ``aggregated_telematics`` table, which is
    built only if it does not exist yet.

    Returns all decisions, each with its value before this run and its merge action.
    """
    rules = rule_sets.get_rule_set(rule_set)
    book = Book.open(spark, inputs, DECISION_INPUTS)
    warehouse = Warehouse(spark, output_dir)
    decisions_table = warehouse.keyed(tables.CLAIM_DECISIONS, _DECISION_SCHEMA)

    stale_df, telematics_df = run_concurrently(
        spark,
        lambda: materialize(
            _find_stale_claims(book, decisions_table.before(run)), "outdated-claims"
        ),
        lambda: _get_or_create_telematics(warehouse, book),
    )
    updates_df = decide_claims(
        apply_rules(_build_rule_input(stale_df, book, telematics_df), rules)
    )
    decisions_table.merge(
        run, updates_df.join(stale_df, "claim_no").selectExpr("*", f"{run} AS run")
    )

    return decisions_table.publish().selectExpr(
        "claim_no",
        "photos",
        "fund_release",
        "amount",
        f"IF(run = {run}, previous_release, fund_release) AS previous_release",
        f"IF(run = {run}, nvl2(previous_release, 'updated', 'inserted'), 'unchanged') "
        "AS merge_action",
    )


def _find_stale_claims(book: Book, decisions_df: DataFrame) -> DataFrame:
    """Return claims with photos not covered by a stored decision, and their previous decision.

    Claims without a policy or policyholder cannot be adjudicated and are skipped until both are
    available.
    """
    metadata_df = (
        book["claim_images_metadata"].select("image_name", "claim_no").distinct()
    )
    return (
        enrichment.count_photos(book["claim_images"], metadata_df, "photos_now")
        .join(decisions_df, "claim_no", "left")
        .filter("photos_now > nvl(photos, 0)")
        .join(book.located_claims().select("claim_no").distinct(), "claim_no", "semi")
        .selectExpr("claim_no", "fund_release AS previous_release")
    )


def _build_rule_input(
    stale_df: DataFrame, book: Book, telematics_df: DataFrame
) -> DataFrame:
    """Build the rule input for the claims in ``stale_df``, scoring only their photos."""
    metadata_df = book["claim_images_metadata"].join(stale_df, "claim_no", "semi")
    image_names_df = metadata_df.select("image_name").distinct()
    photos_df = book["claim_images"].select("image_name", "image_path")
    photos_df = materialize(
        join_summary(photos_df, image_names_df, "image_name", "semi"), "touched-photos"
    )
    filtered_book = book.with_tables(
        claims=book["claims"].join(stale_df, "claim_no", "semi"),
        claim_images_metadata=metadata_df,
        claim_images=photos_df,
        image_features=book["image_features"].join(
            photos_df, F.expr("path = image_path"), "semi"
        ),
    )
    claims_df = enrichment.join_telematics(
        filtered_book.located_claims(), telematics_df
    )
    return enrichment.join_predictions(claims_df, filtered_book.predicted_photos())


def _get_or_create_telematics(warehouse: Warehouse, book: Book) -> DataFrame:
    if warehouse.exists(tables.TELEMATICS):
        return warehouse.read(tables.TELEMATICS)
    return warehouse.replace(tables.TELEMATICS, book.telematics())

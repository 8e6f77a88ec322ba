"""Pipelines that refresh a warehouse before and after a change, and compare the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.operators.frames import alias_columns, union_with_label
from claimflow.operators.models import PROD, DamageModel, get_latest_model
from claimflow.operators.rule_sets import RELEASE
from claimflow.plans.book import CLAIM_INPUTS, MODEL_INPUTS, Book
from claimflow.plans.end_to_end import process_claims
from claimflow.plans.photos.registry import load_all_models, register_model
from claimflow.plans.photos.training import fit_to_convergence, load_vector_examples
from claimflow.plans.reporting.dashboard import stored_report
from claimflow.runtime import parallel_map, materialize, new_scratch_path
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming.source_changes import land_source_changes


def retrain_and_promote(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    rule_set: str = "as_documented",
) -> DataFrame:
    """Refresh the warehouse, retrain on its training photos, promote to prod, and refresh again.

    Returns each claim photo's label before and after, and its row counts in the final decisions.
    The registry is left unchanged if there are no valid training photos.
    """
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))

    def refresh() -> DataFrame:
        process_claims(spark, inputs, warehouse.root, rule_set)
        scores = warehouse.read(tables.PREDICTED_PHOTOS).select(
            "image_path", "damage_prediction.*"
        )
        return materialize(scores.distinct(), "scores")

    before = refresh().selectExpr("image_path", "label AS previous_label")
    photos = warehouse.read(tables.SILVER["training_images"])
    book = Book.open(spark, inputs, MODEL_INPUTS).with_tables(training_images=photos)
    current_model = previous_model = get_latest_model(
        load_all_models(warehouse, book.models), PROD
    )
    if fitted_model := fit_to_convergence(load_vector_examples(book)):
        current_model = register_model(
            warehouse, tables.DAMAGE_MODELS, fitted_model, PROD, book.models
        )
    after = refresh()
    count_exprs = alias_columns(
        rows=F.count("*"), released=F.count_if(F.expr(RELEASE.passes))
    )
    decision_counts = (
        warehouse.read(tables.CLAIM_INSIGHTS).groupBy("image_path").agg(*count_exprs)
    )
    return (
        before.join(after, "image_path")
        .join(decision_counts, "image_path", "left")
        .select(
            "image_path",
            _version(previous_model).alias("previous_version"),
            "previous_label",
            _version(current_model).alias("model_version"),
            "label",
            "score",
            *alias_columns(
                insight_rows=F.zeroifnull("rows"),
                released_rows=F.zeroifnull("released"),
            ),
        )
    )


def changes_to_dashboard(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    rule_set: str = "as_documented",
) -> DataFrame:
    """Return incidents, losses and releases by hour, before and after applying source changes.

    The first refresh uses the input snapshots, and the second propagates their CDC logs through
    the same warehouse layers. For routine use, schedule ``land_source_changes`` and then
    ``process_claims`` with the three tables passed as ``landed``.
    """
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    snapshots = Inputs(spark, inputs, CLAIM_INPUTS)

    def land_snapshot(name: str) -> None:
        warehouse.replace(tables.LANDING_MIRRORS[name], snapshots[name])

    def refresh() -> DataFrame:
        process_claims(spark, inputs, warehouse.root, rule_set, landed=CLAIM_INPUTS)
        count_expr = F.count_if(F.expr(RELEASE.passes)).alias("released_rows")
        release_counts = (
            warehouse.read(tables.CLAIM_INSIGHTS).groupBy("hour").agg(count_expr)
        )
        report = stored_report(spark, warehouse.root, "claims_by_hour")
        report = report.join(release_counts, F.expr("incident_hour <=> hour")).drop(
            "hour"
        )
        return materialize(report, "hours")

    parallel_map(spark, land_snapshot, CLAIM_INPUTS)
    before = refresh()
    land_source_changes(spark, inputs, warehouse.root)
    return union_with_label("stage", {"before": before, "after": refresh()})


def _version(model: DamageModel | None) -> Column:
    return F.lit(model.version if model else None).cast("bigint")

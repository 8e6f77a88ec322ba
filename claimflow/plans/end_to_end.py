"""End-to-end pipeline: landing, bronze, silver, gold, photo scoring, rules and reports."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimflow import tables
from claimflow.operators import rule_sets
from claimflow.operators.decisions import summarize_releases
from claimflow.operators.enrichment import join_predictions
from claimflow.operators.frames import union_with_label
from claimflow.operators.models import PROD, get_latest_model
from claimflow.plans.adjudication.insights import (
    STORED_RULE_SET,
    install_rule_set,
    store_insights,
)
from claimflow.plans.book import MODEL_INPUTS, PHOTO_INPUTS, Book
from claimflow.plans.layers.bronze import (
    ingest_delivered,
    ingest_landed,
    check_no_self_append,
)
from claimflow.plans.layers.gold import rebuild_gold
from claimflow.plans.layers.silver import refresh_silver
from claimflow.plans.photos.prediction import predict_from_pixels, score_training_photos
from claimflow.plans.photos.registry import load_all_models
from claimflow.plans.reporting.dashboard import store_reports
from claimflow.runtime import (
    parallel_map,
    new_scratch_path,
    session_settings,
    run_concurrently,
)
from claimflow.schemas import LANDING_TABLES
from claimflow.sources.freshness import rebuild_if_stale
from claimflow.sources.inputs import Inputs, Location, has_input
from claimflow.sources.warehouse import Warehouse

_REQUIRED_INPUTS = (*LANDING_TABLES, *PHOTO_INPUTS)
_OPTIONAL_INPUT = "training_images"


def process_claims(
    spark: SparkSession,
    inputs: Location,
    output_dir: str,
    rule_set: str,
    landed: Collection[str] = (),
    score_pixels: bool = False,
) -> DataFrame:
    """Refresh every layer, adjudicate all claims and return the released and held totals.

    ``rule_set`` is ``as_documented``, ``as_coded``, or ``stored`` for the warehouse's own rules.
    ``landed`` names the inputs that the landing and folder jobs already wrote to the warehouse,
    which are therefore absent from ``inputs``. Training photos are included if present. Photos are
    scored by the prod model, whether it comes from the inputs or the warehouse. ``score_pixels``
    uses the warehouse's pixel model instead, so no image features or saved models are required.

    Bronze and silver load incrementally, and a gold table is rebuilt only if an upstream source
    has changed. Rules and reports always run. An interrupted run is safe to restart.
    """
    _validate_arguments(rule_set, landed)
    has_training_images = _OPTIONAL_INPUT in landed or has_input(
        spark, inputs, _OPTIONAL_INPUT
    )
    names = (
        [*_REQUIRED_INPUTS, _OPTIONAL_INPUT]
        if has_training_images
        else _REQUIRED_INPUTS
    )
    lookups = ("gazetteer",) if score_pixels else ("gazetteer", *MODEL_INPUTS)
    raw = Inputs(
        spark, inputs, [*(name for name in names if name not in landed), *lookups]
    )
    warehouse = Warehouse(spark, output_dir)
    check_no_self_append(warehouse, raw)

    def ingest(name: str) -> DataFrame:
        if name in landed:
            return ingest_landed(warehouse, name)
        return ingest_delivered(warehouse, raw, name)

    with session_settings(spark, tables.PHOTO_WRITE_OPTIONS):
        bronze = dict(zip(names, parallel_map(spark, ingest, names)))
        stored = {"claim_images_metadata": bronze.pop("claim_images_metadata")}
        stored |= refresh_silver(warehouse, bronze, skip_unchanged=True)
    lookup_versions = dict(zip(lookups, parallel_map(spark, raw.stamp, lookups)))
    book = Book(
        stored | {name: raw[name] for name in lookups}, stored | lookup_versions
    )

    enriched, photos, rules = run_concurrently(
        spark,
        lambda: rebuild_gold(warehouse, book),
        lambda: (_score_pixels if score_pixels else _score_vectors)(warehouse, book),
        lambda: install_rule_set(warehouse, rule_set),
    )
    build_df = partial(join_predictions, enriched, photos)
    scored_claims = rebuild_if_stale(
        warehouse, tables.CLAIMS_WITH_PREDICTIONS, [enriched, photos], build_df
    )
    insights = store_insights(warehouse, scored_claims, rules)
    store_reports(warehouse, book, insights, enriched)
    return summarize_releases(insights, rule_sets.RELEASE.name)


def claims_end_to_end(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    rule_set_names: Sequence[str] = tuple(rule_sets.RULE_SETS),
) -> DataFrame:
    """Run ``process_claims`` once per rule set on the same warehouse and union the totals.

    The warehouse retains the decisions of the last rule set.
    """
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    totals = {
        name: process_claims(spark, inputs, output_dir, name) for name in rule_set_names
    }
    return union_with_label("rule_set", totals)


def _score_vectors(warehouse: Warehouse, book: Book) -> DataFrame:
    model = get_latest_model(load_all_models(warehouse, book.models), PROD)

    def score(
        table: tables.Table, names: Sequence[str], build_df: partial
    ) -> DataFrame:
        sources = [*book.sources("image_features", *names), repr(model)]
        return rebuild_if_stale(warehouse, table, sources, build_df)

    build_claim_scores = partial(book.predicted_photos, damage_prediction=model)
    steps = [(tables.PREDICTED_PHOTOS, PHOTO_INPUTS, build_claim_scores)]
    if _OPTIONAL_INPUT in book:
        build_training_scores = partial(score_training_photos, book, model)
        steps.append(
            (tables.DAMAGE_PREDICTIONS, [_OPTIONAL_INPUT], build_training_scores)
        )
    return parallel_map(warehouse.spark, lambda step: score(*step), steps)[0]


def _score_pixels(warehouse: Warehouse, book: Book) -> DataFrame:
    sources = [*book.sources(*PHOTO_INPUTS), warehouse.read(tables.PIXEL_MODELS)]
    predict = partial(predict_from_pixels, warehouse, book)
    return rebuild_if_stale(warehouse, tables.PREDICTED_PHOTOS, sources, predict)


def _validate_arguments(rule_set: str, landed: Collection[str]) -> None:
    """Fail fast on an unknown rule set or input name, rather than after hours of ingestion."""
    if rule_set != STORED_RULE_SET:
        rule_sets.get_rule_set(rule_set)
    if not set(landed) <= {*_REQUIRED_INPUTS, _OPTIONAL_INPUT}:
        raise ValueError(
            f"only these inputs can be landed: {', '.join(_REQUIRED_INPUTS)}, {_OPTIONAL_INPUT}"
        )

"""Tests for warehouse refreshes with unchanged inputs, a new model, and source changes."""

from datetime import date

from claimflow import tables
from claimflow.jobs import JOBS
from claimflow.operators.models import load_models
from claimflow.plans.book import CLAIM_INPUTS
from claimflow.schemas import CHANGE_LOGS, SOURCE_KEYS
from claimflow.sources.inputs import input_path, override_input_paths
from claimflow.sources.warehouse import Warehouse
from claimflow.specifications import Specifications
from tests.comparison import assert_matches_sql, assert_rows_equal, to_tuples
from tests.landing import read_input


def list_table_files(warehouse: Warehouse) -> dict[str, set[str]]:
    """Return files by table, excluding rules, rule results and reports, which are always rebuilt."""
    return {
        f"{table.layer}.{table.name}": set(warehouse.read(table).inputFiles())
        for table in warehouse.tables()
        if table not in (tables.RULES, tables.CLAIM_INSIGHTS)
        and "report" not in table.name
    }


def test_refresh_rebuilds_only_tables_with_changed_inputs(
    spark, odd_book, landing, output_dir, warehouse
):
    def refresh_and_get_changed_tables(rule_set: str) -> set[str]:
        files_before = list_table_files(warehouse)
        JOBS["process_claims"](spark, inputs, output_dir, rule_set)
        return {
            name
            for name, files in list_table_files(warehouse).items()
            if files != files_before.get(name)
        }

    input_names = ("claim_images", "gazetteer")
    inputs = override_input_paths(
        odd_book, **{name: input_path(landing.folder, name) for name in input_names}
    )
    for name in input_names:
        landing.deliver(name, read_input(odd_book, name)[::2])
    assert "silver.training_images" in refresh_and_get_changed_tables("as_documented")
    assert refresh_and_get_changed_tables("as_coded") == set()

    initial_photo_files = list_table_files(warehouse)["silver.claim_images"]
    for name in input_names:
        landing.deliver(name, read_input(odd_book, name)[1::2])
    assert refresh_and_get_changed_tables("as_coded") == {
        "bronze.claim_images",
        "silver.claim_images",
        f"gold.{tables.PREDICTED_PHOTOS.name}",
        f"gold.{tables.ENRICHED_CLAIMS.name}",
        f"gold.{tables.CLAIMS_WITH_PREDICTIONS.name}",
    }
    assert initial_photo_files < list_table_files(warehouse)["silver.claim_images"]

    period = {"start": date(2020, 6, 1), "end": date(2021, 1, 1)}
    for report in ("damage_by_type", "loss_ratios"):
        stored_df = JOBS["stored_report"](spark, output_dir, report, **period)
        assert_rows_equal(stored_df, to_tuples(JOBS[report](spark, odd_book, **period)))
    lookups = {"gazetteer": inputs["gazetteer"]}
    gold_df = JOBS["silver_to_gold"](spark, lookups, output_dir, from_silver=True)
    assert_matches_sql(gold_df, Specifications().sql("silver_to_gold"), odd_book)


def test_scoring_uses_most_recently_promoted_model(
    spark, sample, output_dir, warehouse
):
    result_df = JOBS["retrain_and_promote"](spark, sample, output_dir)
    input_models = load_models(spark.read.parquet(input_path(sample, "damage_models")))
    *older_models, new_model = load_models(warehouse.read(tables.DAMAGE_MODELS))
    (previous_version,) = [
        model.version for model in input_models if "prod" in model.aliases
    ]
    assert (new_model.version, new_model.aliases) == (
        input_models[-1].version + 1,
        ["prod"],
    )
    assert [set(model.aliases) for model in older_models] == [
        {*m.aliases} - {"prod"} for m in input_models
    ]
    versions_df = result_df.select("previous_version", "model_version").distinct()
    assert_rows_equal(versions_df, [(previous_version, new_model.version)])

    def predict_labels(inputs) -> list[tuple]:
        scored_df = JOBS["claim_images_predicted"](spark, inputs)
        return to_tuples(scored_df.select("image_path", "label").distinct())

    promoted_inputs = override_input_paths(
        sample, damage_models=warehouse.location(tables.DAMAGE_MODELS)
    )
    assert_rows_equal(
        result_df.select("image_path", "previous_label"), predict_labels(sample)
    )
    assert_rows_equal(
        result_df.select("image_path", "label"), predict_labels(promoted_inputs)
    )
    assert not result_df.filter("label != previous_label").isEmpty()
    insights_df = JOBS["claim_insights_documented"](spark, promoted_inputs)
    counts_df = insights_df.selectExpr(
        "count(*)", "count_if(fund_release = 'release funds')"
    )
    assert_rows_equal(
        result_df.groupBy().sum("insight_rows", "released_rows"), to_tuples(counts_df)
    )

    JOBS["promote_model"](spark, output_dir, previous_version)
    JOBS["process_claims"](spark, sample, output_dir, "as_documented")
    predictions_df = warehouse.read(tables.PREDICTED_PHOTOS).select(
        "image_path", "damage_prediction.label"
    )
    assert_rows_equal(predictions_df.distinct(), predict_labels(sample))


def test_no_model_is_saved_without_training_data(
    spark, odd_book, landing, output_dir, warehouse
):
    landing.deliver("training_images", [])
    inputs = override_input_paths(
        odd_book, training_images=input_path(landing.folder, "training_images")
    )
    refit_df = JOBS["refit_damage_model"](spark, inputs, output_dir)
    assert refit_df.isEmpty() and refit_df.columns == [
        "path",
        "label",
        "p_ok",
        "p_minor",
        "p_major",
    ]
    result_df = JOBS["retrain_and_promote"](spark, inputs, output_dir)
    comparison_df = result_df.selectExpr(
        "previous_version", "model_version", "label <=> previous_label"
    )
    assert_rows_equal(comparison_df.distinct(), [(4, 4, True)])
    assert not warehouse.exists(tables.DAMAGE_MODELS)


def replay_changes(folder: str, table_name: str) -> list[dict]:
    """Return a source table's rows after applying its change log in order."""
    rows, key = read_input(folder, table_name), SOURCE_KEYS[table_name]
    for change in sorted(
        read_input(folder, CHANGE_LOGS[table_name]), key=lambda row: row["change_no"]
    ):
        if change[key] is not None and change["operation"] in (
            "insert",
            "update",
            "delete",
        ):
            rows = [row for row in rows if row[key] != change[key]]
            rows += [change] * (change["operation"] != "delete")
    return rows


def test_dashboard_after_source_changes_matches_full_rebuild(
    spark, odd_book, landing, output_dir, warehouse
):
    for name in CLAIM_INPUTS:
        landing.deliver(name, replay_changes(odd_book, name))
    merged_inputs = override_input_paths(
        odd_book, **{name: input_path(landing.folder, name) for name in CLAIM_INPUTS}
    )
    result_df = JOBS["changes_to_dashboard"](spark, odd_book, output_dir)
    for stage, inputs in (("before", odd_book), ("after", merged_inputs)):
        hourly_df = result_df.filter(result_df.stage == stage).drop("stage")
        assert_rows_equal(
            hourly_df.drop("released_rows"),
            to_tuples(JOBS["claims_by_hour"](spark, inputs)),
        )
        released_df = (
            JOBS["claim_decisions"](spark, inputs).groupBy().sum("released_rows")
        )
        assert_rows_equal(
            hourly_df.groupBy().sum("released_rows"), to_tuples(released_df)
        )

    files_before = list_table_files(warehouse)
    JOBS["land_source_changes"](spark, odd_book, output_dir)
    JOBS["process_claims"](
        spark, odd_book, output_dir, "as_documented", landed=CLAIM_INPUTS
    )
    assert list_table_files(warehouse) == files_before

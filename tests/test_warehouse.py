from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from claimflow.plans.layers import upkeep
from claimflow.runtime import create_local_dataframe
from claimflow.sources import keyed_table
from claimflow.sources.warehouse import NAME_SETTING, Warehouse
from claimflow.tables import TELEMATICS, Table
from tests.comparison import assert_rows_equal

NOTES = Table("silver", "notes", "the adjuster's notes")
COUNTERS = Table("gold", "counters", key=("k",))


def make_failing_df(spark):
    return spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS k", "int(1 / (id - 3)) AS v"
    )


def test_replace_changes_rows_and_schema_but_preserves_comment_and_tier(
    spark, warehouse
):
    warehouse.replace(NOTES, spark.range(5))
    query = (
        f"SELECT :day AS `a day` FROM {warehouse.identifier(NOTES)} WHERE id < :most"
    )
    warehouse.replace_from_query(
        Table("silver", "notes"), query, {"day": date(2020, 1, 1), "most": 2}
    )
    assert_rows_equal(
        warehouse.describe(),
        [("silver", "notes", "a day", "date", NOTES.comment, "silver", 2)],
    )


def test_table_can_be_rebuilt_from_itself(spark, warehouse):
    original_df = warehouse.replace(NOTES, spark.range(2))
    warehouse.replace(NOTES, original_df.selectExpr("id + 10 AS id"))
    assert_rows_equal(spark.table(warehouse.identifier(NOTES)), [(10,), (11,)])
    assert_rows_equal(original_df, [(0,), (1,)])


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace(NOTES, spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(NOTES, make_failing_df(spark))
    assert_rows_equal(warehouse.read(NOTES), [(0,), (1,)])
    assert_rows_equal(warehouse.replace(NOTES, spark.range(1)), [(0,)])


def test_drop_is_idempotent_and_preserves_data_files(spark, warehouse):
    warehouse.replace(NOTES, spark.range(2))
    table_path = warehouse.location(NOTES)
    warehouse.drop(NOTES)
    warehouse.drop(NOTES)
    assert warehouse.describe().isEmpty()
    with pytest.raises(LookupError, match="silver.notes"):
        warehouse.read(NOTES)
    assert warehouse.superseded() == [table_path]
    assert spark.read.parquet(table_path).count() == 2


def test_another_catalog_discovers_tables_from_storage(spark, tmp_path):
    root = str(tmp_path / "it's 100% odd")
    Warehouse(spark, root).replace(NOTES, spark.range(2))
    Warehouse(spark, root).replace(NOTES, spark.range(3))
    assert Warehouse(spark, root, name="elsewhere").read(NOTES).count() == 3


def test_named_warehouse_supports_query_describe_and_drop(spark, output_dir, configure):
    Warehouse(spark, output_dir).replace(TELEMATICS, spark.range(5))
    configure({NAME_SETTING: "motor"})
    sql = "SELECT count(*) FROM {gold}.aggregated_telematics WHERE id >= :least"
    assert_rows_equal(upkeep.run_query(spark, output_dir, sql, {"least": 3}), [(2,)])
    assert spark.table("motor_gold.aggregated_telematics").count() == 5
    assert Warehouse(spark).name != "motor"
    expected_row = (
        "gold",
        TELEMATICS.name,
        "id",
        "bigint",
        TELEMATICS.comment,
        "gold",
        5,
    )
    assert_rows_equal(upkeep.describe_tables(spark, output_dir), [expected_row])
    assert_rows_equal(upkeep.drop_table(spark, output_dir, "gold", TELEMATICS.name), [])
    assert upkeep.superseded_folders(spark, output_dir).count() == 1


@pytest.fixture
def counters(warehouse) -> keyed_table.KeyedTable:
    return warehouse.keyed(COUNTERS, "k string, v int")


def make_key_value_df(spark, values: dict):
    return create_local_dataframe(
        spark, [{"k": k, "v": v} for k, v in values.items()], "k string, v int"
    )


def test_merges_insert_update_and_delete_by_key(spark, warehouse, counters):
    assert_rows_equal(counters.publish(), [])
    assert_rows_equal(warehouse.read(COUNTERS), [])
    counters.merge(0, make_key_value_df(spark, {"a": 1, "b": 1, None: 1}))
    counters.merge(
        5, make_key_value_df(spark, {"a": 2, "b": -1, "c": 2}), deleted="v < 0"
    )
    assert_rows_equal(counters.publish(), [("a", 2), ("c", 2), (None, 1)])
    assert_rows_equal(warehouse.read(COUNTERS), [("a", 2), ("c", 2), (None, 1)])
    lookup_keys_df = make_key_value_df(spark, {None: 0, "b": 0}).select("k")
    assert_rows_equal(counters.before(5, lookup_keys_df), [("b", 1), (None, 1)])


def test_another_catalog_reads_merged_state_of_keyed_table(spark, output_dir, counters):
    counters.merge(0, make_key_value_df(spark, {"a": 1}))
    counters.merge(1, make_key_value_df(spark, {"a": 2}))
    counters.publish()
    assert_rows_equal(
        Warehouse(spark, output_dir, name="reader").read(COUNTERS), [("a", 2)]
    )


def test_merge_is_atomic_and_skips_replays(spark, counters):
    counters.merge(0, make_key_value_df(spark, {"a": 1}))
    with pytest.raises(PySparkException):
        counters.merge(1, make_failing_df(spark))
    assert_rows_equal(counters.publish(), [("a", 1)])
    assert counters.merge(1, make_key_value_df(spark, {"a": 2}))
    assert not counters.merge(1, make_key_value_df(spark, {"a": 3}))
    with pytest.raises(ValueError, match="already past merge 0"):
        counters.merge(0, make_key_value_df(spark, {"a": 4}))
    assert_rows_equal(counters.publish(), [("a", 2)])


def test_compaction_limits_directories_scanned(spark, warehouse, counters):
    for merge_id in range(8):
        counters.merge(
            merge_id,
            make_key_value_df(spark, {"latest": merge_id, str(merge_id): merge_id}),
            "v = 2",
        )
        if merge_id % 3 == 0:
            counters.compact()
        assert len({Path(file).parent for file in counters.publish().inputFiles()}) <= 3
    assert_rows_equal(
        counters.publish(), [("latest", 7), *((str(n), n) for n in range(8) if n != 2)]
    )
    required_dirs = {Path(file).parent.name for file in counters.before(7).inputFiles()}
    superseded_dirs = {Path(folder).name for folder in warehouse.superseded()}
    assert superseded_dirs and not superseded_dirs & required_dirs

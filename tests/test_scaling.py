"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.jobs import JOBS
from claimflow.operators.skew import (
    join_summary,
    prefilter_by_join_key,
    group_after_join,
)

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "claim_decisions",
        "investigation_queue",
        "model_promotion_impact",
        "claims_by_hour",
        "facet_counts",
        "loss_ratios",
        "loss_ratio_by_segment",
        "confusion_matrix",
        "dropped_claims",
        "photo_link_audit",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_forced_broadcasts_or_image_content(
    spark, odd_book, configure, capsys, name
):
    configure({**BROADCAST_DISABLED_CONF, "spark.sql.maxMetadataStringLength": "2000"})
    plan = get_query_plan(JOBS[name](spark, odd_book), capsys)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|content|_rescued_data", plan
    )


@pytest.mark.parametrize("name", ["incident_speed_check", "incident_location"])
def test_telemetry_is_prefiltered_by_bounded_bitmap_before_sort_or_shuffle(
    spark, odd_book, configure, capsys, name
):
    configure({**BROADCAST_DISABLED_CONF, "spark.sql.maxMetadataStringLength": "2000"})
    plan = get_query_plan(JOBS[name](spark, odd_book), capsys)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|content|_rescued_data|policies", plan
    )
    assert plan.count("BroadcastExchange") == 1
    prefilter_subplan = re.search(
        r"BroadcastHashJoin .*_word.*(?s:.*?)FileScan.*", plan
    )[0]
    assert "telemetry" in prefilter_subplan and not re.search(
        "Sort|Exchange", prefilter_subplan
    )


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter_by_join_key(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1000
        and filtered_df.count() < 1020
    )


def test_telemetry_is_scanned_once_and_timestamps_are_parsed_once(
    spark, odd_book, capsys
):
    plan = get_query_plan(JOBS["incident_speed_check"](spark, odd_book), capsys)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[chassis_no#\d+,event_timestamp#\d+,speed#\d+]",
                plan,
            )
        )
        == 1
    )
    assert plan.count("RLIKE(event_timestamp") == 1


def test_investigation_queue_applies_window_group_limit_before_shuffle(
    spark, odd_book, capsys
):
    plan = get_query_plan(JOBS["investigation_queue"](spark, odd_book), capsys)
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, configure, capsys
):
    configure(
        {
            **BROADCAST_DISABLED_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )
    summary_df = skewed_df.groupBy("k").count()

    def uses_skew_join(df: DataFrame) -> bool:
        assert len(df.collect()) == 40_001
        return "skew=true" in get_query_plan(df, capsys)

    agg_exprs = (F.max("v"), F.max("count"))
    assert not uses_skew_join(
        skewed_df.join(summary_df, "k", "left").groupBy("k").agg(*agg_exprs)
    )
    assert uses_skew_join(
        group_after_join(join_summary(skewed_df, summary_df, "k", "left"), "k").agg(
            *agg_exprs
        )
    )

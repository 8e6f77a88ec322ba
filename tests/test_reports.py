import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.operators import estimates, reports
from claimflow.operators.ranking import with_global_row_number
from claimflow.plans.reporting import dashboard, distributions
from claimflow.runtime import create_local_dataframe
from claimflow.specifications import Specifications
from claimflow.tables import report_table
from tests.comparison import assert_matches_sql, assert_rows_equal, to_tuples, run_sql
from tests.landing import read_input

START, END = date(2020, 1, 1), date(2020, 1, 3)
CLAIM_SCHEMA = (
    "claim_date date, type string, severity string, hour int, "
    "injury decimal(18,2), property decimal(18,2), vehicle decimal(18,2)"
)


def test_date_bounds_are_exclusive_for_counts_and_inclusive_for_amounts(spark):
    claim = {"type": "theft", "severity": "any", "injury": Decimal(1)}
    claims_df = create_local_dataframe(
        spark,
        [{**claim, "claim_date": date(2020, 1, d)} for d in range(1, 5)],
        CLAIM_SCHEMA,
    )
    assert_rows_equal(reports.claims_by_type(claims_df, START, END), [("theft", 1)])
    assert_rows_equal(
        reports.damage_by_type(claims_df, START, END),
        [
            ("liability damage", "theft", Decimal("3.00")),
            ("property damage", "theft", None),
        ],
    )


def test_property_damage_sums_each_column_before_adding(spark):
    rows = [
        {"hour": 1, "property": 10},
        {"hour": 1, "vehicle": 5},
        {"hour": None, "property": 10},
    ]
    hourly_df = reports.claims_by_hour(
        create_local_dataframe(spark, rows, CLAIM_SCHEMA)
    )
    assert to_tuples(hourly_df) == [(None, 1, None, None), (1, 2, None, 15)]


def test_rollup_of_empty_input_returns_grand_total_row(spark):
    rollup_df = reports.loss_rollup(create_local_dataframe(spark, [], CLAIM_SCHEMA))
    assert_rows_equal(rollup_df, [(0, None, None, None, 0, None, None, None)])


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (dashboard.claims_by_driver_age, "driver_age"),
        (dashboard.claims_by_zip, "position"),
    ],
)
def test_ordered_reports_return_sorted_rows(spark, odd_book, job, column):
    values = [row[column] for row in job(spark, odd_book).collect()]
    assert len(values) > 2 and values == sorted(values)


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_global_row_number(spark.range(0, 1000, 1, 5), F.desc("id"))
    assert_rows_equal(ranked_df, [(i, 1000 - i) for i in range(1000)])


def test_refresh_without_dates_uses_default_date_range_per_report(
    spark, odd_book, output_dir, warehouse
):
    dashboard.dashboard_refresh(spark, odd_book, output_dir, START, END)
    dashboard.dashboard_refresh(spark, odd_book, output_dir)
    for name in dashboard.CHARTS:
        assert_matches_sql(
            warehouse.read(report_table(name)), Specifications().sql(name), odd_book
        )


def assert_quantiles(
    rows: list[tuple], groups: dict[tuple, list], quantiles: list[float]
) -> None:
    assert len(rows) == len(groups)
    for row in rows:
        *key, group_size = row[: -len(quantiles)]
        values = sorted(groups[tuple(key)])
        assert group_size == len(values)
        for quantile, estimate in zip(quantiles, row[-len(quantiles) :]):
            min_rank = math.floor((quantile - 0.01) * group_size)
            max_rank = math.ceil((quantile + 0.01) * group_size)
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]


@pytest.mark.parametrize("inputs", ["odd_book", "sample"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, request, inputs
):
    folder = request.getfixturevalue(inputs)
    totals = defaultdict(list)
    speeds = defaultdict(list)
    for claim in read_input(folder, "claims"):
        if claim["total"] is not None:
            totals[claim["type"], claim["severity"]].append(claim["total"])
    for reading in read_input(folder, "telemetry"):
        chassis_no = reading["chassis_no"]
        speed = reading["speed"]
        if None not in (chassis_no, speed) and not math.isnan(speed):
            speeds[(chassis_no,)].append(speed)
    assert_quantiles(
        to_tuples(distributions.approx_claim_quantiles(spark, folder)),
        totals,
        [0.5, 0.9, 0.99],
    )
    assert_quantiles(
        to_tuples(distributions.approx_vehicle_speeds(spark, folder)),
        speeds,
        [0.5, 0.95],
    )


def test_approx_quantiles_support_max_decimal_amount(spark, landing):
    max_amount = Decimal("9999999999999999.99")
    landing.deliver(
        "claims",
        [{"total": total} for total in (-max_amount, Decimal("0.07"), max_amount)],
    )
    quantiles_df = distributions.approx_claim_quantiles(spark, landing.folder)
    assert_rows_equal(
        quantiles_df, [(None, None, 3, Decimal("0.07"), max_amount, max_amount)]
    )


def test_approx_quantiles_preserve_decimal_precision(spark, landing):
    totals = [Decimal(f"1234567890123456.{cents}") for cents in (77, 78, 79)]
    landing.deliver("claims", [{"total": total} for total in totals])
    quantiles_df = distributions.approx_claim_quantiles(spark, landing.folder)
    assert_rows_equal(quantiles_df, [(None, None, 3, totals[1], totals[2], totals[2])])


def test_active_vehicle_estimate_is_exact_at_low_cardinality(spark, odd_book):
    exact_count_sql = f"""
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT chassis_no)
        FROM (
            SELECT *, strftime(event_timestamp, '%Y-%m') AS month
            FROM ({Specifications().sql("silver_telemetry")})
            WHERE chassis_no IS NOT NULL AND event_timestamp IS NOT NULL
        )
        GROUP BY ROLLUP (month)
    """
    assert_rows_equal(
        distributions.approx_active_vehicles(spark, odd_book),
        to_tuples(run_sql(exact_count_sql, odd_book)),
    )


def test_active_vehicle_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    readings_df = spark.range(300_000).selectExpr(
        "string(id DIV 2) AS chassis_no",
        "timestamp_seconds(id % 2 * 3000000) AS event_timestamp",
    )
    baseline = dict(
        estimates.estimate_active_vehicles(readings_df).drop("readings").collect()
    )
    assert baseline == pytest.approx(
        dict.fromkeys(["1970-01", "1970-02", "all"], 150_000), rel=0.03
    )
    duplicated_df = readings_df.union(readings_df).repartition(3)
    assert (
        dict(
            estimates.estimate_active_vehicles(duplicated_df).drop("readings").collect()
        )
        == baseline
    )

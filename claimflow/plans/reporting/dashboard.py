"""Claims dashboard: on-demand reports and a job that refreshes all report tables.

Unless noted otherwise, reports use the adjudicated rows, so a claim is counted once per photo.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import reports
from claimflow.operators.enrichment import ROW_WEIGHT_COLUMN, count_photos
from claimflow.operators.frames import alias_columns, union_with_label
from claimflow.operators.skew import join_summary
from claimflow.plans.book import CLAIM_INPUTS, PHOTO_INPUTS, Book
from claimflow.runtime import parallel_map, materialize
from claimflow.schemas import MONEY_TOTAL_TYPE
from claimflow.sources.inputs import Location
from claimflow.sources.warehouse import Warehouse
from claimflow.tables import CLAIM_INSIGHTS, ENRICHED_CLAIMS, SILVER, report_table

# Default report date ranges, which share a start date.
DEFAULT_START_DATE = date(2015, 1, 1)
LOSS_END_DATE = date(2021, 5, 1)
SUMMARY_END_DATE = date(2024, 5, 4)
TYPE_END_DATE = date(2025, 8, 16)

# The grouping keys and measure for each stored report's chart.
CHARTS = {
    "claims_by_type": (["type"], "claim_count"),
    "claims_by_vehicle": (["make", "model_year"], "count"),
    "claims_by_driver_age": (["driver_age"], "count"),
    "claims_by_zip": (["zip_code"], "count"),
    "claims_by_model_year": (["model_year"], "count"),
    "claims_by_hour": (["incident_hour"], "incidents"),
    "claims_summary": (["incident_type", "incident_severity"], "count_severity"),
    "damage_by_type": (["type", "incident_type"], "amount"),
    "loss_by_incident_type": (["incident_type"], "amount"),
    "loss_ratios": ([], "losses"),
}

_DIMENSIONS = (
    "claim_date",
    "type",
    "severity",
    "hour",
    "age",
    "make",
    "model_year",
    "zip_code",
)
_AMOUNT_COLUMNS = ("injury", "property", "vehicle")


def get_report_builders(
    book: Book,
    adjudicated: DataFrame,
    geocoded: DataFrame,
    start: date | None,
    end: date | None,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report. Omitted dates use that report's defaults."""

    def get_period(default_end: date) -> tuple[date, date]:
        return start or DEFAULT_START_DATE, end or default_end

    return {
        "claims_by_type": partial(
            reports.claims_by_type, adjudicated, *get_period(TYPE_END_DATE)
        ),
        "claims_by_vehicle": partial(reports.claims_by_vehicle, adjudicated),
        "claims_by_driver_age": partial(reports.claims_by_driver_age, adjudicated),
        "claims_by_zip": partial(reports.claims_by_zip, geocoded),
        "claims_by_model_year": partial(reports.claims_by_model_year, adjudicated),
        "claims_by_hour": partial(reports.claims_by_hour, adjudicated),
        "claims_summary": partial(
            reports.claims_summary, adjudicated, *get_period(SUMMARY_END_DATE)
        ),
        "damage_by_type": partial(
            reports.damage_by_type, adjudicated, *get_period(LOSS_END_DATE)
        ),
        "loss_by_incident_type": partial(
            reports.loss_by_incident_type, adjudicated, *get_period(LOSS_END_DATE)
        ),
        "loss_ratios": partial(
            reports.loss_ratios,
            book["claims"],
            book["policies"],
            *get_period(LOSS_END_DATE),
        ),
    }


def store_reports(
    warehouse: Warehouse,
    book: Book,
    adjudicated: DataFrame,
    geocoded: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> dict[str, DataFrame]:
    """Compute each report and overwrite its table."""
    builders = get_report_builders(book, adjudicated, geocoded, start, end)

    def write_report(name: str) -> DataFrame:
        return warehouse.replace(report_table(name), builders[name]())

    return dict(zip(builders, parallel_map(warehouse.spark, write_report, builders)))


def stored_report(
    spark: SparkSession,
    warehouse_dir: str,
    report: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute one dashboard report for any date range, using only silver and gold tables."""
    if report not in CHARTS:
        raise ValueError(f"unknown report {report!r}; choose from {', '.join(CHARTS)}")
    read = Warehouse(spark, warehouse_dir).read
    book = Book({name: read(SILVER[name]) for name in ("claims", "policies")})
    return get_report_builders(
        book, read(CLAIM_INSIGHTS), read(ENRICHED_CLAIMS), start, end
    )[report]()


def dashboard_refresh(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Store all reports for a date range, and return each chart's row count and measure total.

    Omitted dates use each report's defaults.
    """
    book = Book.open(spark, inputs, (*CLAIM_INPUTS, *PHOTO_INPUTS))
    photo_counts = count_photos(
        book["claim_images"], book["claim_images_metadata"], ROW_WEIGHT_COLUMN
    )
    claims = join_summary(book.located_claims(), photo_counts, "claim_no", "left")
    claims = materialize(
        claims.selectExpr(*_DIMENSIONS, *_AMOUNT_COLUMNS, ROW_WEIGHT_COLUMN),
        "report-rows",
    )
    adjudicated = claims.filter(F.isnotnull(ROW_WEIGHT_COLUMN))
    geocoded = claims.drop(ROW_WEIGHT_COLUMN)
    stored = store_reports(
        Warehouse(spark, output_dir), book, adjudicated, geocoded, start, end
    )

    def summarize_chart(name: str) -> DataFrame:
        keys, measure = CHARTS[name]
        chart = reports.reaggregate(stored[name], keys, [measure])
        return chart.agg(
            *alias_columns(
                row_count=F.count("*"), total=F.sum(measure).cast(MONEY_TOTAL_TYPE)
            )
        )

    return union_with_label("report", {name: summarize_chart(name) for name in stored})


def recent_dashboard(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard for the recent years that the loss reports exclude by default."""
    return dashboard_refresh(
        spark, inputs, output_dir, start=LOSS_END_DATE, end=TYPE_END_DATE
    )


def claims_by_type(
    spark: SparkSession,
    inputs: Location,
    start: date = DEFAULT_START_DATE,
    end: date = TYPE_END_DATE,
) -> DataFrame:
    """Count claims with a reported severity by incident type. Claim date bounds are exclusive."""
    return reports.claims_by_type(_load_claims_per_photo(spark, inputs), start, end)


def claims_summary(
    spark: SparkSession,
    inputs: Location,
    start: date = DEFAULT_START_DATE,
    end: date = SUMMARY_END_DATE,
) -> DataFrame:
    """Count claims by incident type and reported severity. Claim date bounds are exclusive."""
    return reports.claims_summary(_load_claims_per_photo(spark, inputs), start, end)


def claims_by_vehicle(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count claims by the make and model year of the insured vehicle."""
    return reports.claims_by_vehicle(_load_claims_per_photo(spark, inputs))


def claims_by_model_year(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count claims by vehicle model year, across all makes."""
    return reports.claims_by_model_year(_load_claims_per_photo(spark, inputs))


def claims_by_hour(spark: SparkSession, inputs: Location) -> DataFrame:
    """Aggregate incidents, liability loss and property loss by hour of day."""
    return reports.claims_by_hour(_load_claims_per_photo(spark, inputs))


def claims_by_driver_age(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count claims by driver age, excluding implausible ages."""
    return reports.claims_by_driver_age(_load_claims_per_photo(spark, inputs))


def claims_by_zip(spark: SparkSession, inputs: Location) -> DataFrame:
    """Rank policyholder zip codes by claim count, without weighting by photo count."""
    return reports.claims_by_zip(
        Book.open(spark, inputs, CLAIM_INPUTS).located_claims()
    )


def damage_by_type(
    spark: SparkSession,
    inputs: Location,
    start: date = DEFAULT_START_DATE,
    end: date = LOSS_END_DATE,
) -> DataFrame:
    """Liability against property damage for each incident type, from one day to another."""
    return reports.damage_by_type(_load_claims_per_photo(spark, inputs), start, end)


def loss_by_incident_type(
    spark: SparkSession,
    inputs: Location,
    start: date = DEFAULT_START_DATE,
    end: date = LOSS_END_DATE,
) -> DataFrame:
    """Compute each incident type's loss and its share of the total over a date range."""
    return reports.loss_by_incident_type(
        _load_claims_per_photo(spark, inputs), start, end
    )


def facet_counts(
    spark: SparkSession,
    inputs: Location,
    incident_type: str = "Multi-vehicle Collision",
    severity: str = "Total Loss",
    start: date = DEFAULT_START_DATE,
    end: date = SUMMARY_END_DATE,
) -> DataFrame:
    """For each value of each dashboard filter, count the rows matching the other two filters."""
    filters = {
        "type": F.col("type") == incident_type,
        "severity": F.col("severity") == severity,
        "claim_date": reports.filed_between_exclusive(start, end),
    }
    return reports.facet_counts(_load_claims_per_photo(spark, inputs), filters)


def _load_claims_per_photo(spark: SparkSession, inputs: Location) -> DataFrame:
    return Book.open(spark, inputs, (*CLAIM_INPUTS, *PHOTO_INPUTS)).claims_per_photo()

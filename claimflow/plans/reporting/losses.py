"""Loss and loss ratio reports. Photos are not joined, so they never duplicate claim rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import reports
from claimflow.plans.book import CLAIM_INPUTS, Book
from claimflow.plans.reporting.dashboard import LOSS_END_DATE, DEFAULT_START_DATE
from claimflow.sources.inputs import Location


def loss_ratios(
    spark: SparkSession,
    inputs: Location,
    start: date = DEFAULT_START_DATE,
    end: date = LOSS_END_DATE,
) -> DataFrame:
    """Compute the overall, liability and property loss ratios for an inclusive date range."""
    book = Book.open(spark, inputs, ["claims", "policies"])
    return reports.loss_ratios(book["claims"], book["policies"], start, end)


def loss_ratio_by_segment(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute the loss ratio by vehicle make and policy effective year."""
    book = Book.open(spark, inputs, ["claims", "policies"])
    return reports.loss_ratio_by_segment(book["claims"], book["policies"])


def loss_rollup(spark: SparkSession, inputs: Location) -> DataFrame:
    """Aggregate claims and losses by year, incident type and severity, with subtotals."""
    return reports.loss_rollup(Book.open(spark, inputs, CLAIM_INPUTS).located_claims())

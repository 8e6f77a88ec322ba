"""Data quality audits for expectation violations, cleaning losses, duplicate keys and joins."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.paths import image_name_from_path, label_from_path
from claimflow.operators import linkage, quality
from claimflow.operators.cleaning import DATE_PARSERS
from claimflow.operators.frames import union_with_label
from claimflow.plans.book import CLAIM_INPUTS, PHOTO_INPUTS, Book
from claimflow.runtime import parallel_map
from claimflow.schemas import RESCUED_DATA
from claimflow.schemas import SOURCE_KEYS
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse
from claimflow.tables import violations_table

# Secondary column used to identify a failing row, since its primary key may be null.
_CONTEXT_COLUMNS = {
    "telemetry": "chassis_no",
    "policies": "chassis_no",
    "claims": "policy_no",
    "customers": "name",
}


def expectation_violations(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    expectations: Mapping[str, quality.Expectations] = quality.EXPECTATIONS,
) -> DataFrame:
    """Write raw rows that fail an expectation to violation tables and list them for remediation.

    ``expectations`` maps each input to the named SQL predicates it is validated against.
    """
    raw = Inputs(spark, inputs, expectations)
    warehouse = Warehouse(spark, output_dir)

    def write_violations(name: str) -> DataFrame:
        violations = quality.find_violations(raw[name], expectations[name])
        return warehouse.replace(violations_table(name), violations).selectExpr(
            "_expectation AS expectation",
            "_has_null AS has_null",
            f"string({_CONTEXT_COLUMNS.get(name, 'NULL')}) AS clue",
        )

    return union_with_label(
        "table_name",
        dict(zip(expectations, parallel_map(spark, write_violations, expectations))),
    )


def cleaning_losses(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count values that cleaning turns into nulls or empty strings, which expectations miss."""

    def build_path_check(cleaned: Column) -> tuple[Column, Column]:
        return F.col("path"), F.when(cleaned != "", True)

    columns = {
        name: {
            column: (F.col(column), parse(F.col(column)))
            for column, parse in parsers.items()
        }
        for name, parsers in DATE_PARSERS.items()
    }
    columns["training_images"] = {"label": build_path_check(label_from_path("path"))}
    columns["claim_images"] = {
        "image_name": build_path_check(image_name_from_path("path"))
    }
    raw = Inputs(spark, inputs, columns)
    losses = {
        name: quality.count_cleaning_losses(raw[name], columns[name])
        for name in columns
    }
    return union_with_label("table_name", losses)


def repeated_keys(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find duplicate business keys, which cause claims to fan out in joins."""
    raw = Inputs(spark, inputs, SOURCE_KEYS)
    duplicates = {
        name: quality.find_duplicate_keys(raw[name], key, ignore=[RESCUED_DATA])
        for name, key in SOURCE_KEYS.items()
    }
    return union_with_label("table_name", duplicates)


def dropped_claims(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find claims that never reach a decision and the join step that drops each one."""
    names = (*CLAIM_INPUTS, *PHOTO_INPUTS)
    book = Book.open(spark, inputs, names)
    return linkage.find_dropped_claims(*(book[name] for name in names))


def photo_link_audit(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find photos that are missing, unlisted, ambiguous or linked to the wrong claim or vehicle."""
    names = (*PHOTO_INPUTS, "claims", "policies")
    book = Book.open(spark, inputs, names)
    return linkage.audit_photo_links(*(book[name] for name in names))

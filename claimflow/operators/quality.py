"""Data quality expectations and profiling. Invalid rows are reported but never dropped."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.geo import VALID_COORDINATES
from claimflow.functions.sql_text import quote_name, quote_text
from claimflow.operators.frames import aggregate_to_rows, alias_columns

# Maps expectation names to SQL predicates. A row fails if the predicate is false or null.
Expectations = Mapping[str, str]

EXPECTATIONS: Mapping[str, Expectations] = {
    "telemetry": {"valid_coordinates": VALID_COORDINATES},
    "policies": {"valid_policy_no": "policy_no IS NOT NULL"},
    "claims": {
        "valid_claim_number": "claim_no IS NOT NULL",
        "valid_incident_hour": "hour BETWEEN 0 AND 23",
    },
    "customers": {"valid_customer_id": "customer_id IS NOT NULL"},
}


def check_expectations(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return one boolean column per expectation, indicating whether each row passes."""
    return df.select(
        *(_passes(predicate).alias(name) for name, predicate in expectations.items())
    )


def summarize_expectations(results_df: DataFrame) -> DataFrame:
    """Aggregate ``check_expectations`` output in one pass.

    Returns ``passed`` and ``failed`` counts for each ``expectation``.
    """

    def build_aggs(name: str) -> list[Column]:
        passes = F.col(quote_name(name))
        return alias_columns(
            expectation=F.lit(name),
            passed=F.count_if(passes),
            failed=F.count_if(~passes),
        )

    return aggregate_to_rows(results_df, map(build_aggs, results_df.columns))


def find_violations(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return each invalid row in full, once per failed expectation.

    ``_expectation`` holds the name, and ``_has_null`` distinguishes missing from invalid values.
    """
    violations = [
        F.when(
            ~_passes(predicate),
            F.struct(
                *alias_columns(
                    _expectation=F.lit(name), _has_null=_has_null_input(df, predicate)
                )
            ),
        )
        for name, predicate in expectations.items()
    ]
    all_pass = " AND ".join(f"({predicate}\n)" for predicate in expectations.values())
    return df.filter(~_passes(all_pass)).select(
        "*", F.inline(F.array_compact(F.array(*violations)))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, non-null count and, for strings, total UTF-8 bytes.

    Comparing profiles is a cheap check that a copy has not lost rows or altered text.
    """

    def build_aggs(column: str, dtype: str) -> list[Column]:
        quoted_col = quote_name(column)
        size_sql = (
            f"coalesce(sum(octet_length({quoted_col})), 0)"
            if dtype == "string"
            else "bigint(NULL)"
        )
        return [
            F.expr(f"{quote_text(column)} AS column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count({quoted_col}) AS filled_count"),
            F.expr(f"{size_sql} AS text_bytes"),
        ]

    return aggregate_to_rows(
        df, (build_aggs(column, dtype) for column, dtype in df.dtypes)
    )


def count_cleaning_losses(
    df: DataFrame, column_pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count values that were missing, nulled by cleaning or kept, per (raw, cleaned) pair."""

    def build_aggs(name: str, raw: Column, cleaned: Column) -> list[Column]:
        raw_count = F.count(raw)
        cleaned_count = F.count(cleaned)
        return alias_columns(
            column_name=F.lit(name),
            missing=F.count("*") - raw_count,
            lost=raw_count - cleaned_count,
            kept=cleaned_count,
        )

    return aggregate_to_rows(
        df, (build_aggs(name, *pair) for name, pair in column_pairs.items())
    )


def find_duplicate_keys(
    df: DataFrame, key: str, ignore: Iterable[str] = ()
) -> DataFrame:
    """Return duplicate non-null keys with their row count and number of distinct row versions."""
    keyed_df = df.drop(*ignore).filter(F.isnotnull(key))
    versions = keyed_df.groupBy(*map(quote_name, keyed_df.columns)).agg(
        F.count("*").alias("_rows")
    )
    return (
        versions.groupBy(key)
        .agg(*alias_columns(row_count=F.sum("_rows"), versions=F.count("*")))
        .filter("row_count > 1")
        .select(F.col(key).cast("string").alias("key_value"), "row_count", "versions")
    )


def _passes(predicate: str) -> Column:
    return F.coalesce(F.expr(predicate), F.lit(False))


def _has_null_input(df: DataFrame, predicate: str) -> Column:
    """Check whether any column the predicate references is null, ignoring string literals."""
    stripped_sql = re.sub(r"'(?:\\.|[^'\\])*'", "", predicate)
    null_checks = [
        f"{quote_name(column)} IS NULL"
        for column in df.columns
        if re.search(
            rf"(?<![\w.]){re.escape(column)}(?![\w(])", stripped_sql, re.IGNORECASE
        )
    ]
    return F.expr(" OR ".join(null_checks) or "false")

"""Change data capture (CDC) operators for the relational source's change logs.

Each change holds the row's after-image, an ``operation`` and a ``change_no`` (its log sequence
number). Commit times may not follow that order, and changes may be duplicated or arrive late.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import utc_date
from claimflow.operators.skew import join_summary

OPERATIONS = ("insert", "update", "delete")
# Operation assigned to version history rows that come from the initial snapshot.
SNAPSHOT = "snapshot"


def is_valid_change(key: str) -> Column:
    """Check for a non-null key and an exact match in ``OPERATIONS``. Never evaluates to null."""
    return F.isnotnull(key) & F.coalesce(
        F.col("operation").isin(*OPERATIONS), F.lit(False)
    )


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the valid change with the highest ``change_no`` for each key.

    Each task shuffles only its own latest change per key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("change_no"))
    )
    ranked_df = changes.filter(is_valid_change(key)).withColumn("_recency", row_number)
    return ranked_df.filter("_recency = 1").drop("_recency")


def apply_changes(
    snapshot: DataFrame, latest_changes: DataFrame, key: str
) -> DataFrame:
    """Apply the output of ``get_latest_changes``, replacing or deleting all rows of changed keys.

    Inserts and updates are both upserts. Rows with a null key or no change are kept, including
    duplicates.
    """
    unchanged_df = join_summary(snapshot, latest_changes.select(key), key, "left_anti")
    upserts_df = latest_changes.filter("operation != 'delete'")
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True).select(
        *snapshot.columns
    )


def build_version_history(
    snapshot: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return every version of every key: the snapshot rows plus the deduplicated valid changes."""
    changes_df = changes.filter(is_valid_change(key)).dropDuplicates(["change_no"])
    initial_df = snapshot.filter(F.isnotnull(key)).withColumn(
        "operation", F.lit(SNAPSHOT)
    )
    return changes_df.unionByName(initial_df, allowMissingColumns=True)


def join_version_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row to its key's version as of the end of the UTC day in ``date_col``.

    ``versions`` comes from ``build_version_history``. A row matches the highest-numbered change
    committed by then, falling back to every snapshot row for its key. Adds the version's columns,
    its ``change_no`` and a ``changed_later`` flag. ``operation`` is null if no version existed or
    the key had been deleted.

    To avoid joining each row to every change of its key, change dates and lookup dates are combined
    into one timeline per key, with at most one row per day. A running maximum then forward-fills
    ``change_no``.
    """
    changes_df = versions.filter("change_no IS NOT NULL")
    change_dates_df = changes_df.select(
        key, utc_date("committed_at").alias(date_col), "change_no"
    )
    key_window = Window.partitionBy(key)
    as_of_change_no = F.max("change_no").over(
        key_window.orderBy(F.asc_nulls_first(date_col))
    )
    timeline_key = F.struct(key, date_col).alias("_moment")
    timeline_df = (
        change_dates_df.unionByName(df.select(key, date_col), allowMissingColumns=True)
        .groupBy(key, date_col)
        .agg(F.max("change_no").alias("change_no"))
        .select(
            timeline_key,
            as_of_change_no.alias("change_no"),
            (~as_of_change_no.eqNullSafe(F.max("change_no").over(key_window))).alias(
                "changed_later"
            ),
        )
    )
    version_key = F.struct(key, "change_no").alias("_version")
    non_deleted_df = (
        versions.filter("operation != 'delete'")
        .select("*", version_key)
        .drop(key, "change_no")
    )
    return (
        df.select("*", timeline_key)
        .join(timeline_df, "_moment")
        .select("*", version_key)
        .join(non_deleted_df, "_version", "left")
        .drop("_moment", "_version")
    )

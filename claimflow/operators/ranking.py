"""Global row numbering without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.runtime import materialize


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, a 1-based row number in the given sort order.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes, one
    row per shuffle partition, go through a single task and are broadcast back as offsets. The
    sorted rows are materialized first, because recomputing could change the partition boundaries.
    """
    id_cols = {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    numbered_df = materialize(df.orderBy(*order_by).withColumns(id_cols), "ranges")
    sizes = numbered_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_range"))
    offsets = sizes.select(
        "_range", (cumulative_count - F.col("last")).alias("_offset")
    )
    return (
        numbered_df.join(F.broadcast(offsets), "_range")
        .withColumn("position", F.expr("int(_id + _offset)"))
        .drop("_range", "_id", "_offset")
    )

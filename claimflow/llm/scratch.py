"""Intermediate tables written to the cluster's shared storage so they survive executor loss."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from claimflow.runtime import new_scratch_path, session_settings

_LOW_RESOURCE_CONF = {
    # Without this, shuffle files stay on disk until a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python tasks process a few megabytes of text at a time, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, by default in shared storage, and read it back."""
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    with session_settings(spark, _LOW_RESOURCE_CONF):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


class ScratchSpace:
    """A temporary folder for one operator's intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "working")
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        folder = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is needed only within the ``with`` block."""
        self._tables += 1
        return materialize(df, f"{self._folder}/{self._tables}")

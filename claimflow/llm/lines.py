"""Line-level deduplication of boilerplate such as menus, footers and disclaimers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.documents import ascii_lower, keyed
from claimflow.llm.scratch import ScratchSpace, materialize
from claimflow.llm.words import WHITE_SPACE
from claimflow.operators.skew import join_summary


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop lines of at least ``min_length`` characters found in ``min_documents`` or more documents.

    Lines are trimmed, ASCII-lowercased and compared by 128-bit hash. With ``keep_first``, a
    repeated line is retained in the document with the smallest ``doc_id``. For each row, returns
    ``doc_id``, ``n_lines``, ``n_dropped``, the zero-based ``dropped`` line numbers and the remaining
    ``text``. Only hashes are aggregated, so text is shuffled just once, for the join with the
    dropped line numbers.

    Null or empty text counts as one empty line, and there is no limit on line or text length.
    Duplicate rows count as one document and get identical results. Null ids have the lowest
    priority for keeping a line. Empty input gives an empty result.
    """
    rows = keyed(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.table(_hash_lines(rows, min_length))
        line_stats = lines.groupBy("line_hash").agg(
            F.count_distinct("key").alias("documents"),
            F.min("key.doc_id").alias("keeper"),
        )
        frequent_hashes = line_stats.filter(F.col("documents") >= min_documents)
        repeated_lines = join_summary(lines, frequent_hashes, "line_hash")
        if keep_first:
            repeated_lines = repeated_lines.filter("NOT key.doc_id <=> keeper")
        line_numbers = F.sort_array(F.collect_set("number"))
        dropped = materialize(
            repeated_lines.groupBy("key").agg(line_numbers.alias("dropped"))
        )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return (
        rows.join(dropped, "key", "left")
        .withColumns(
            {
                "lines": F.split("text", "\n"),
                "dropped": F.coalesce("dropped", F.array()),
            }
        )
        .select(
            "key.doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            F.size("dropped").cast("long").alias("n_dropped"),
            "dropped",
            F.array_join(
                F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
            ).alias("text"),
        )
    )


def _hash_lines(rows: DataFrame, min_length: int) -> DataFrame:
    return (
        rows.select("key", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE.decode())))
        .filter(F.length("line") >= min_length)
        .select(
            "key",
            "number",
            F.unhex(F.md5(ascii_lower(F.col("line")))).alias("line_hash"),
        )
    )

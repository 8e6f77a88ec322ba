"""Report queries that run each corpus operator with production parameters on a folder of tables.

Reports contain counts and digests. Call the operators directly for the texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import measure_contamination
from claimflow.llm.documents import WHITESPACE_CHARS
from claimflow.llm.licenses import COMMON_NOTICES, scan_licenses
from claimflow.llm.lines import drop_repeated_lines
from claimflow.llm.mixing import mix_sources
from claimflow.llm.near_duplicates import near_duplicate_groups
from claimflow.llm.neighbours import VectorIndex
from claimflow.llm.phrase_index import PhraseIndex
from claimflow.llm.quality import MIN_QUALITY_SCORE, score_quality
from claimflow.llm.shards import write_training_shards
from claimflow.llm.substrings import remove_repeated_passages
from claimflow.sources.inputs import Location, input_path

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, inputs: Location, name: str) -> DataFrame:
    return spark.read.parquet(input_path(inputs, name))


def source_mix(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count the words used from each document in a corpus-sized mix of up to 3 epochs."""
    return mix_sources(read_table(spark, inputs, "documents"), SOURCE_WEIGHTS).usage()


def training_shards(spark: SparkSession, inputs: Location) -> DataFrame:
    """Write all documents as shuffled token shards and return the location of each sequence."""
    return write_training_shards(read_table(spark, inputs, "documents"))


def repeated_passages(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count each document's words removed as duplicate 35-grams, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, inputs, "documents"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept")
    )


def benchmark_overlap(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    index = PhraseIndex.build(read_table(spark, inputs, "documents"))
    return measure_contamination(
        index, read_table(spark, inputs, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ","), "items"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, inputs: Location) -> DataFrame:
    """Report the licenses mentioned in each document.

    The base columns cover only exact matches of the most common names. ``labels`` covers all
    notices, including fuzzy matches, and ``score`` is the highest similarity, or 0 if none match.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    def is_base_match(match: Column) -> Column:
        return (match.edits == 0) & match.notice.isin(*COMMON_NOTICES)

    scanned = scan_licenses(read_table(spark, inputs, "documents"))
    return scanned.withColumn("base", F.filter("matches", is_base_match)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start_word").alias("first_word"),
        F.array_max("base.start_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def nearest_neighbours(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, inputs, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_lines(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count the duplicate lines dropped from each document, and hash the remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, inputs, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text"), "kept")
    )


def near_duplicates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Group documents at a word-bigram similarity of 0.8 and flag each group's representative."""
    groups = near_duplicate_groups(
        read_table(spark, inputs, "documents"), shingle_words=2
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id kept"
    )


def quality_scores(spark: SparkSession, inputs: Location) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, inputs, "labels").filter(~held_out)
    scores = score_quality(read_table(spark, inputs, "documents"), labels)
    return scores.select("key.doc_id", "score").select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def _sha256(text: Column, name: str) -> Column:
    return F.sha2(text, 256).alias(f"{name}_sha256")

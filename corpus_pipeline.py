"""From raw documents to token shards in training order.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains ``documents``, ``labels`` and ``benchmark``. Each stage's output is
materialized, so it can be inspected and losing an executor only recomputes part of one stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import drop_contaminated
from claimflow.llm.mixing import mix_sources
from claimflow.llm.near_duplicates import drop_near_duplicates
from claimflow.llm.quality import drop_low_quality
from claimflow.llm.queries import SOURCE_WEIGHTS, read_table
from claimflow.llm.scratch import materialize
from claimflow.llm.shards import write_training_shards
from claimflow.runtime import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source meets its target share of words."""
    mixed_df = mix_sources(docs, SOURCE_WEIGHTS).texts(docs)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the shuffled token shards and return an index with one row per sequence."""
    return write_training_shards(docs, folder)


# See each stage's operator for its edge-case handling. Extra columns are passed through.
STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, shard_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the shard index."""
    scratch_dir = new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is write_tokens:
            stage = partial(stage, folder=shard_folder)
        docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    index = run(build_session(), arguments.tables, arguments.output)
    index.agg(F.count("*").alias("sequences"), F.sum("n_tokens").alias("tokens")).show()

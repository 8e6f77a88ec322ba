"""Approximate nearest neighbour search by inner product, using a collision-counting LSH index.

Vectors are hash-partitioned into segments of bounded size. The hash includes the id, so frequently
repeated vectors do not cause skew. Each task searches one segment for one block of queries and
emits only the top k results per query. No model is fitted, and no data is collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.collisions import LSHConfig, Segment
from claimflow.llm.scratch import materialize
from claimflow.llm.tasks import Columns, arrow_schema, map_groups
from claimflow.runtime import enable_pickle_by_value

# The sorted arrays use 16-bit vector indices; this limit leaves headroom for uneven partitioning.
MAX_SEGMENT_VECTORS = 1 << 15

_SEGMENTS_SCHEMA = "segment long, dimension int, ids binary, vectors binary, values binary, order binary"
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A persisted, segmented index over a table with ``vec_id`` and ``embedding`` columns.

    Rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite
    value, are ignored both as candidates and as queries. Duplicate rows are removed.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str | None = None,
        hashing: LSHConfig = LSHConfig(),
        segment_vectors: int = 8192,
    ) -> Self:
        """Build an index of all valid rows and write it to a new ``folder``."""
        if not 0 < segment_vectors <= MAX_SEGMENT_VECTORS:
            raise ValueError(f"expected segments of 1 to {MAX_SEGMENT_VECTORS} vectors")
        partitioned, _ = _partition_vectors(vectors, "segment", segment_vectors)
        segments = map_groups(
            partitioned.groupBy("segment"),
            partial(_build_segments, hashing),
            _SEGMENTS_SCHEMA,
        )
        return cls(
            materialize(segments.withMetadata("values", asdict(hashing)), folder)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(spark.read.parquet(folder))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        exclude_self: bool = True,
        queries_per_block: int = 8192,
    ) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact inner product in double precision, and ties go to the smaller id. A
        query is compared only with vectors of the same dimension, and ``exclude_self`` skips those
        with the query's id. If fewer than ``k`` are eligible, all are returned. Distinct queries
        with the same id are ranked together. Without queries or vectors the result is empty.
        """
        enable_pickle_by_value()
        hashing = LSHConfig(**self.segments.schema["values"].metadata)
        last_segment = self.segments.agg(F.max("segment")).first()[0] or 0
        query_blocks, num_blocks = _partition_vectors(
            queries, "block", queries_per_block
        )
        replicated_queries = query_blocks.withColumn(
            "segment", _explode_range(last_segment + 1)
        )
        replicated_segments = self.segments.withColumn(
            "block", _explode_range(num_blocks)
        )
        result_schema = arrow_schema(_RESULTS_SCHEMA)
        candidates = (
            replicated_queries.groupBy("segment", "block")
            .cogroup(replicated_segments.groupBy("segment", "block"))
            .applyInArrow(
                lambda block, segments: _search_segments(
                    block, segments, hashing, k, exclude_self, result_schema
                ),
                _RESULTS_SCHEMA,
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with ``partition_col`` added, and the number of partitions."""
    rows = (
        vectors.selectExpr(
            "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
    )
    num_partitions = rows.count() // target_size + 1
    return (
        rows.distinct().withColumn(
            partition_col, F.pmod(F.xxhash64("id", "vector"), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _group_by_dimension(
    rows: pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its ids and vector matrix."""
    dimensions = rows["vector"].value_lengths().to_numpy()
    groups = {
        dim: rows.filter(dimensions == dim) for dim in np.unique(dimensions).tolist()
    }
    return {
        dim: (
            group["id"].to_numpy(),
            group["vector"].flatten().to_numpy().reshape(-1, dim),
        )
        for dim, group in groups.items()
    }


def _build_segments(hashing: LSHConfig, rows: pa.RecordBatch) -> Iterator[Columns]:
    for dimension, (ids, vectors) in _group_by_dimension(rows.sort_by("id")).items():
        values, order = hashing.sorted_arrays(vectors)
        arrays = {"ids": ids, "vectors": vectors, "values": values, "order": order}
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        yield {"segment": rows["segment"][:1], "dimension": [dimension], **serialized}


def _search_segments(
    block: pa.Table,
    segments: pa.Table,
    hashing: LSHConfig,
    k: int,
    exclude_self: bool,
    result_schema: pa.Schema,
) -> pa.Table:
    queries = (
        _group_by_dimension(pa.concat_batches(block.to_batches())) if len(block) else {}
    )
    result_batches = []
    for row in segments.to_pylist():
        if row["dimension"] not in queries:
            continue
        segment = Segment(
            hashing,
            np.frombuffer(row["ids"], np.int64),
            np.frombuffer(row["vectors"]).reshape(-1, row["dimension"]),
            np.frombuffer(row["values"], np.float32).reshape(hashing.projections, -1),
            np.frombuffer(row["order"], np.uint16).reshape(hashing.projections, -1),
        )
        query_ids, vectors = queries[row["dimension"]]
        ids, scores = zip(
            *segment.search(vectors, query_ids if exclude_self else None, k)
        )
        repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
        result_batches.append(
            pa.record_batch(
                [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
                result_schema,
            )
        )
    return pa.Table.from_batches(result_batches, result_schema)

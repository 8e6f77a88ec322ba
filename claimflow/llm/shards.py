"""Pre-shuffled shards of token ids, stored in training order.

Documents are tokenized and packed end to end into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a global slot, and each range of slots becomes one file of
fixed-stride records. A trainer reads the files sequentially and needs only a slot number to resume.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.arrays import pack, concat_ranges
from claimflow.llm.documents import KEY_TYPE, keyed
from claimflow.llm.files import create_file, open_file, create_output_folder
from claimflow.llm.positions import (
    hash_bucket,
    split_into_blocks,
    div,
    permute,
    exclusive_prefix_sum,
)
from claimflow.llm.scratch import ScratchSpace, materialize
from claimflow.llm.tasks import MAX_TASKS, Columns, broadcast, map_partitions, map_texts
from claimflow.llm.tokenizer import Tokenizer

MANIFEST = "manifest.json"
NUM_WRITE_PASSES = 3
_PART_TOKENS = 8192
# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 8 << 20
_INDEX_SCHEMA = (
    "slot long, sequence_id long, shard long, byte_offset long, n_tokens int, "
    "doc_ids array<long>, crc32 long, path string"
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a folder of shards."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    vocabulary_sha256: str
    seed: int

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)


def write_training_shards(
    docs: DataFrame,
    folder: str | None = None,
    vocabulary: str | None = None,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Write all of ``docs`` as shuffled token sequences into a new ``folder``.

    Returns the index, which is also stored there. It has one row per sequence: its ``slot``, its
    ``sequence_id`` in packing order, its ``shard``, ``path`` and ``byte_offset``, ``n_tokens``
    before padding, its ``doc_ids`` and the ``crc32`` of its bytes. Only the last sequence is
    padded, with end-of-text ids. The manifest is written last and marks the folder as complete. The
    output bytes depend on the rows and the seed, not on partitioning.

    A null or empty text produces only an end-of-text id, and a long text spans multiple sequences.
    Duplicate rows are all written, but spaced apart. Empty input produces no shards.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("sequences and shards must not be empty")
    spark = docs.sparkSession
    tokenizer = Tokenizer(vocabulary)
    folder = create_output_folder(spark, folder, "shards")
    with ScratchSpace(spark) as scratch:
        packed = scratch.table(
            _pack_buckets(tokenize(docs, tokenizer), docs.count(), seed)
        )
        totals = packed.groupBy("bucket").agg(F.sum("size").alias("total"))
        bucket_offsets = scratch.table(
            totals.withColumn("first", exclusive_prefix_sum("total", [], "bucket"))
        )
        total_tokens = bucket_offsets.agg(F.sum("total")).first()[0] or 0
        layout = ShardLayout(
            sequences=-(-total_tokens // sequence_length),
            sequence_length=sequence_length,
            shard_sequences=shard_sequences,
            dtype=tokenizer.dtype.str,
            end_of_text=tokenizer.end_of_text,
            vocabulary_sha256=tokenizer.digest,
            seed=seed,
        )
        fragments = _split_at_sequence_boundaries(packed, bucket_offsets, layout)
        write_partition = partial(_write_shards, folder, layout)
        index_parts = [
            scratch.table(map_partitions(pass_df, write_partition, _INDEX_SCHEMA))
            for pass_df in _iter_write_passes(fragments, layout)
        ]
        index = materialize(reduce(DataFrame.union, index_parts), f"{folder}/index")
    with create_file(f"{folder}/{MANIFEST}") as file:
        file.write(json.dumps(asdict(layout), indent=2).encode())
    return index


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, seeking directly to ``first_slot``."""
    with open_file(f"{folder}/{MANIFEST}") as file:
        layout = ShardLayout(**json.loads(file.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        with open_file(_shard_path(folder, shard)) as file:
            records_to_skip = max(first_slot - shard * layout.shard_sequences, 0)
            file.seek(min(records_to_skip * layout.stride, file.size()))
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``key``, ``tokens`` (packed little-endian ids) and token count ``size``.

    Long texts are split into rows numbered by ``part``, so no later step copies an entire text.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def encode(chunk: pa.RecordBatch) -> Columns:
        token_ids, offsets = tokenizer_bc.value.encode(chunk["text"])
        part_counts = -(-np.diff(offsets) // _PART_TOKENS)
        row_idx = np.repeat(np.arange(len(chunk)), part_counts)
        parts = concat_ranges(0, part_counts)
        offsets = np.append(offsets[row_idx] + parts * _PART_TOKENS, len(token_ids))
        keys = chunk["key"].take(row_idx)
        tokens = pack(token_ids, offsets)
        return {"key": keys, "part": parts, "size": np.diff(offsets), "tokens": tokens}

    schema = f"key {KEY_TYPE}, part int, size long, tokens binary"
    return map_texts(keyed(docs), encode, schema, _CHUNK_BYTES)


def _pack_buckets(tokenized: DataFrame, num_rows: int, seed: int) -> DataFrame:
    """Hash documents into buckets and compute each row's ``start`` offset within its bucket.

    Rows are ordered by copy number first, to keep copies of an upsampled document apart.
    """
    copy_number = F.row_number().over(
        Window.partitionBy("bucket", "key", "part").orderBy("size")
    )
    return (
        tokenized.withColumn("bucket", hash_bucket("key", num_rows, seed))
        .repartition("bucket")
        .withColumn("copy", copy_number)
        .withColumn(
            "start", exclusive_prefix_sum("size", ["bucket"], "copy", "key", "part")
        )
        .select("bucket", "start", "key.doc_id", "size", "tokens")
    )


def _split_at_sequence_boundaries(
    packed: DataFrame, bucket_offsets: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries and assign each fragment its slot and shard.

    Sequences are assembled only by the writer, which saves a shuffle. There are at most
    ``MAX_BUCKETS`` buckets, so their offsets can be broadcast.
    """
    bytes_per_token = np.dtype(layout.dtype).itemsize
    global_start = F.col("first") + F.col("start")
    with_offsets = packed.join(F.broadcast(bucket_offsets), "bucket").withColumn(
        "start", global_start
    )
    tokens = F.substring(
        "tokens", F.col("skip") * bytes_per_token + 1, F.col("length") * bytes_per_token
    )
    slot = permute(F.col("block"), max(layout.sequences, 1), F.lit(layout.seed))
    return (
        split_into_blocks(with_offsets, layout.sequence_length)
        # explode() blocks predicate pushdown, so each slot is computed only once.
        .withColumn("slot", F.explode(F.array(slot)))
        .select("slot", "block", "offset", "doc_id", tokens.alias("tokens"))
        .withColumn("shard", div("slot", layout.shard_sequences))
    )


def _iter_write_passes(
    fragments: DataFrame, layout: ShardLayout
) -> Iterator[DataFrame]:
    """Yield sorted fragments, range-partitioned by shard, in up to ``NUM_WRITE_PASSES`` passes.

    Only one pass's shuffle files are on disk alongside the finished shards. Range boundaries are
    known in advance, so no sampling is needed.
    """
    shards_per_pass = layout.shards // NUM_WRITE_PASSES + 1
    num_partitions = min(shards_per_pass, MAX_TASKS)
    for first_shard in range(0, max(layout.shards, 1), shards_per_pass):
        shard_offset = F.col("shard") - first_shard
        pass_df = fragments.filter(shard_offset.between(0, shards_per_pass - 1))
        partition_id = div(shard_offset * num_partitions, shards_per_pass).cast("int")
        yield pass_df.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("slot", "offset")


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def _write_shards(
    folder: str, layout: ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Stream sorted fragments into shard files and yield the index rows of each finished shard."""
    padding = np.array([layout.end_of_text], layout.dtype).tobytes()
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        path, index = _shard_path(folder, shard), []
        with create_file(path) as file:
            for (slot, sequence_id), group in groupby(
                shard_rows, itemgetter("slot", "block")
            ):
                fragments = list(group)
                tokens = b"".join(fragment["tokens"] for fragment in fragments)
                n_tokens = len(tokens) // len(padding)
                record = tokens + padding * (layout.sequence_length - n_tokens)
                file.write(record)
                index.append(
                    {
                        "slot": slot,
                        "sequence_id": sequence_id,
                        "shard": shard,
                        "byte_offset": len(index) * layout.stride,
                        "n_tokens": n_tokens,
                        "doc_ids": list(
                            dict.fromkeys(fragment["doc_id"] for fragment in fragments)
                        ),
                        "crc32": zlib.crc32(record),
                        "path": path,
                    }
                )
        yield {name: [entry[name] for entry in index] for name in index[0]}

"""Sample a weighted mixture of sources using only built-in DataFrame functions.

Each source's words are packed into fixed-length blocks. The output is a sequence of slots, split
into shards. Each slot samples a source, a per-source permutation maps the draw index to a block
number, and blocks are joined on that number. Only sizes are shuffled until the text is requested.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    get_document_key,
    keyed,
)
from claimflow.llm.positions import (
    hash_bucket,
    split_into_blocks,
    div,
    permute,
    exclusive_prefix_sum,
    with_start_offset,
)
from claimflow.llm.scratch import ScratchSpace, materialize

# The sources table is ranked in a single task and broadcast, so larger tables are rejected.
MAX_SOURCES = 1_000_000
_TICKETS_PER_ROW = 4096

Weights = Sequence[float] | Mapping[str | None, float]


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    ``sources`` holds each source's ``source_size`` and ``target``, and ``documents`` holds each
    row's ``size``. ``pieces`` defines the mixture: each row takes ``length`` words from document
    ``key``, starting after its first ``skip`` words, and places them at ``offset`` in the block
    identified by ``shard`` and ``slot``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's sampled word count (``taken``, including repeats) and source stats."""
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return (
            self.documents.join(sampled_counts, "row", "left")
            .join(F.broadcast(self.sources), "source_no")
            .withColumn("taken", F.zeroifnull("taken"))
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` with their original columns, one row per use of a document.

        If only some of a document's blocks were sampled, ``text`` contains only those words. Input
        rows are deduplicated on id, text and source, keeping an arbitrary row.
        """
        samples = (
            self.pieces.groupBy("row", "key", "source_no", "epoch")
            .agg(
                F.sort_array(F.collect_list(F.struct("skip", "length"))).alias("parts"),
                (F.sum("length") == F.max("size")).alias("whole"),
            )
            .join(F.broadcast(self.sources), "source_no")
            .select(F.struct("key", "source").alias("origin"), "parts", "whole")
        )
        join_key = F.struct(
            get_document_key(docs).alias("key"), _get_source_column(docs)
        )
        rows = docs.select(join_key.alias("origin"), F.struct("*").alias("doc"))
        rows = rows.dropDuplicates(["origin"]).join(samples, "origin")
        # Preserve each word's trailing whitespace.
        words = F.regexp_extract_all(
            "doc.text", F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
        )
        sampled_words = F.transform(
            F.array(words), lambda x: _concat_slices(x, F.col("parts"))
        )[0]
        text = F.when(F.col("whole"), F.col("doc.text")).otherwise(
            F.array_join(sampled_words, "")
        )
        return rows.select(F.col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample ``share`` times the word count of ``docs``, allocated to each ``source`` by weight.

    ``weights`` is either a mapping from source name to weight (unlisted sources get 0) or a
    sequence cycled over the sources in code point order. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed to the other sources by weight. Each
    source meets its target to the nearest word and uses all its blocks before repeating any. The
    result depends on the rows and the seed, not on partitioning.

    Null is treated as a separate source and sorts last. Null and blank texts have size 0 and are
    never sampled. Long texts span as many blocks as needed, duplicate rows count as separate
    documents, and empty input gives an empty mixture.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and share must not be negative, and sizes must be positive"
        )
    with ScratchSpace(docs.sparkSession) as scratch:
        size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
        doc_sizes = scratch.table(
            keyed(docs, _get_source_column(docs)).select("key", "source", size)
        )
        source_sizes = scratch.table(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        if source_sizes.count() > MAX_SOURCES:
            raise ValueError(f"expected at most {MAX_SOURCES} sources")
        sources = materialize(
            _with_quotas(
                _compute_targets(source_sizes, weights, share, max_epochs), block_words
            )
        )
        documents = materialize(_assign_document_offsets(doc_sizes, sources, seed))
    slots = _assign_sources_to_slots(sources, shard_blocks, seed)
    sampled_blocks = _choose_blocks(
        slots.join(F.broadcast(sources), "source_no"), block_words, seed
    )
    pieces = (
        split_into_blocks(documents, block_words)
        .join(sampled_blocks, ["source_no", "block"])
        .withColumn("length", F.expr("int(least(length, words_left - offset))"))
        .filter("length > 0")
        .drop("start", "words_left")
    )
    return Mixture(sources, documents, pieces)


def _get_source_column(docs: DataFrame) -> Column:
    return docs["source"].cast("string").alias("source")


def _concat_slices(words: Column, spans: Column) -> Column:
    return F.flatten(
        F.transform(spans, lambda span: F.slice(words, span.skip + 1, span.length))
    )


def _get_source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weights[name]))
        for name in weights
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _compute_targets(
    source_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Number the sources and compute each one's ``target`` word count by water-filling.

    Sources reach their cap in order of ``ceiling / weight``. For each source, assuming all earlier
    ones are capped gives a level (words per unit of weight) for the remaining sources. The maximum
    of these levels is the one that iteratively redistributing the excess would converge to.
    """
    global_window = Window.partitionBy()
    sort_keys = (F.try_divide("ceiling", "weight"), "source_no")
    running_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = running_window.orderBy(*map(F.desc, sort_keys))
    remaining_words = share * F.sum("source_size").over(
        global_window
    ) - exclusive_prefix_sum("ceiling", [], *sort_keys)
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    return (
        source_sizes.withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumn("weight", _get_source_weight(weights))
        .withColumn("ceiling", F.expr("IF(weight > 0, source_size, 0)") * max_epochs)
        .withColumn(
            "level", F.try_divide(remaining_words, F.sum("weight").over(reverse_window))
        )
        .withColumn(
            "target",
            F.least("ceiling", F.max("level").over(global_window) * F.col("weight")),
        )
        .drop("ceiling", "level")
    )


def _count_blocks(n_words: Column, block_words: int) -> Column:
    return div(n_words + block_words - 1, block_words)


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add the word ``quota``, the number of block ``draws`` to fill it, and ``first_ticket``."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.col("quota")
    full_epoch_blocks = div(quota, size) * _count_blocks(size, block_words)
    return (
        sources.withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "draws", full_epoch_blocks + _count_blocks(quota % size, block_words)
        )
        .withColumn("first_ticket", exclusive_prefix_sum("draws", [], "source_no"))
    )


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Order each source's documents by a seeded hash and assign cumulative ``start`` offsets."""
    source_lookup = sources.select(F.col("source").alias("name"), "source_no")
    rows = doc_sizes.join(F.broadcast(source_lookup), F.expr("source <=> name"))
    rows = rows.withColumn("bucket", hash_bucket("key", doc_sizes.count(), seed))
    return with_start_offset(rows, F.col("size"), "source_no", "bucket", "key").select(
        F.monotonically_increasing_id().alias("row"),
        "key",
        "source_no",
        "start",
        "size",
    )


def _assign_sources_to_slots(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` a source and a ``draw`` index within that source.

    Each source gets one global index (``ticket``) per block it must supply, and these indices are
    randomly permuted onto the slots. Per-shard source counts are therefore multinomial, conditioned
    on the overall quotas; independent sampling would miss the targets and exceed the caps. A
    shard's starting offset in each source is the cumulative count from the preceding shards.
    """
    n_slots = sources.agg(F.sum("draws")).first()[0] or 1
    last_ticket = F.col("first_ticket") + F.col("draws") - 1
    batch_starts = F.explode(
        F.sequence("first_ticket", last_ticket, F.lit(_TICKETS_PER_ROW))
    )
    tickets = F.explode(
        F.sequence("first", F.least(F.col("first") + _TICKETS_PER_ROW - 1, last_ticket))
    )
    assignments = (
        sources.filter("draws > 0")
        .withColumn("first", batch_starts)
        .repartition(sources.sparkSession.sparkContext.defaultParallelism, "first")
        .select("source_no", tickets.alias("ticket"))
        .select(
            "source_no", permute(F.col("ticket"), n_slots, F.lit(seed)).alias("slot")
        )
        .withColumn("shard", div("slot", shard_blocks))
    )
    indexed_slots = with_start_offset(
        materialize(assignments), F.lit(1), "source_no", "shard", "slot"
    )
    return indexed_slots.withColumnRenamed("start", "draw")


def _choose_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Map each draw to a ``block``, using a separate permutation per source and epoch.

    A source's trailing partial block stays last, so the remaining quota (``words_left``) can be
    derived from the draw index.
    """
    size = F.col("source_size")
    epoch = F.col("epoch")
    draw_in_epoch = F.col("turn")
    n_blocks = _count_blocks(size, block_words)
    n_full_blocks = div(size, block_words)
    permuted_block = permute(
        draw_in_epoch, n_full_blocks, F.lit(seed), F.col("source"), epoch
    )
    return slots.withColumns(
        {"epoch": div("draw", n_blocks), "turn": F.col("draw") % n_blocks}
    ).select(
        "shard",
        "slot",
        "source_no",
        "epoch",
        F.when(draw_in_epoch < n_full_blocks, permuted_block)
        .otherwise(draw_in_epoch)
        .alias("block"),
        (F.col("quota") - epoch * size - draw_in_epoch * block_words).alias(
            "words_left"
        ),
    )

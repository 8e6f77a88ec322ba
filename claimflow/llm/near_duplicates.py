"""Cluster near-duplicate documents using MinHash LSH with tensored keys.

The algorithm avoids all-pairs comparison within buckets without capping bucket size:

1. Documents with identical shingle sets are deduplicated into one node.
2. The most central node in each bucket is its pivot. Each node is compared, on full shingle sets,
   with the pivot it collides with most often, and the verified edges form connected components.
3. Buckets whose nodes all belong to one component are now resolved. For nodes in the other buckets,
   a prefix filter finds all remaining candidate pairs that could merge two components (Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008). Exact bounds from the coarse
   and fine parity bitmaps prune most candidates, and the rest are verified on full sets.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.documents import get_document_key, keyed
from claimflow.llm.minhash import (
    Banding,
    build_shingle_sets,
    difference_lower_bound,
    fine_difference_lower_bound,
    compute_signatures,
    assign_lsh_buckets,
)
from claimflow.llm.scratch import ScratchSpace, materialize
from claimflow.operators.components import connected_components
from claimflow.operators.skew import join_summary
from claimflow.runtime import session_settings

# Reject any banding whose false negative rate at the similarity threshold exceeds this.
MAX_MISS_PROBABILITY = 0.01
# Whole-stage codegen fuses the join and parity filter into a method too large to JIT-compile.
_JOIN_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}


@dataclass(frozen=True)
class _JaccardThreshold:
    """A Jaccard threshold, checked as an integer ratio so pairs exactly at the threshold match."""

    threshold: Fraction

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def allows(
        self, min_difference: Column, size: Column, other_size: Column
    ) -> Column:
        """Check if sets differing in at least ``min_difference`` shingles can meet the threshold."""
        return self.reached((size + other_size - min_difference) / 2, size, other_size)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle. For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component), its ``key``, and ``leader``, the key of the component's
    representative document.

    Null and blank texts have empty shingle sets and match nothing. Long texts are not truncated.
    Duplicate rows get identical results, a null id represents a component only if it has no
    non-null id, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "expected shingles of a word or more, and a threshold above 0 and up to 1"
        )
    if banding.miss_probability(threshold) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"a threshold of {threshold} needs more halves or fewer rows: {banding}"
        )
    jaccard = _JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.table(
            compute_signatures(keyed(docs), shingle_words, banding)
        )
        nodes = scratch.table(
            signatures.filter("size > 0")
            .groupBy("set_id")
            .agg(_min_key().alias("key"), F.first("halves").alias("halves"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        bucket_members = scratch.table(
            _with_pivots(scratch.table(assign_lsh_buckets(nodes, banding)))
        )
        candidates = nodes.join(
            bucket_members.select("node").distinct(), "node"
        ).select("key", "node")
        texts = keyed(docs).dropDuplicates(["key"]).join(candidates, "key").drop("key")
        sets = scratch.table(build_shingle_sets(texts, shingle_words))
        roots = connected_components(
            _confirm(_select_most_frequent_pivots(bucket_members), sets, jaccard)
        )
        roots = _merge_bucket_components(bucket_members, sets, roots, jaccard, scratch)
        return materialize(
            _assign_components(signatures, _with_root(nodes.drop("halves"), roots))
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return the row with the smallest id from each of the ``near_duplicate_groups``, unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, threshold, banding)
    rows = docs.select(
        get_document_key(docs).alias("leader"), F.struct("*").alias("doc")
    )
    representatives = groups.select("leader").distinct()
    return (
        rows.dropDuplicates(["leader"])
        .join(representatives, "leader", "left_semi")
        .select("doc.*")
    )


def _min_key() -> Column:
    return F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))


def _spans_multiple_components() -> Column:
    """Return an aggregate that is true if a group's nodes belong to more than one component."""
    return (F.min("root") < F.max("root")).alias("open")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _with_pivots(entries: DataFrame) -> DataFrame:
    """Drop single-node buckets and add the bucket's ``pivot`` to each remaining entry."""
    most_central = F.max(F.struct("centrality", "node")).node.alias("pivot")
    pivots = entries.groupBy("bucket").agg(most_central, F.count("*").alias("nodes"))
    bucket_members = join_summary(entries, pivots.filter("nodes > 1"), "bucket")
    return bucket_members.select("bucket", "node", "pivot")


def _select_most_frequent_pivots(bucket_members: DataFrame) -> DataFrame:
    collision_counts = (
        bucket_members.filter("node != pivot").groupBy("node", "pivot").count()
    )
    return collision_counts.groupBy("node").agg(
        F.max(F.struct("count", "pivot")).pivot.alias("other")
    )


def _prefilter_pairs(
    pairs: DataFrame, sets: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Prune candidate pairs using the fine parity bitmaps, which are far smaller than full sets."""
    bitmaps = sets.select("node", "size", "fine_parities")
    other_bitmaps = bitmaps.toDF("other", "other_size", "other_parities")
    min_difference = fine_difference_lower_bound(
        F.col("fine_parities"), F.col("other_parities")
    )
    is_candidate = jaccard.allows(min_difference, F.col("size"), F.col("other_size"))
    return (
        pairs.join(bitmaps, "node")
        .join(other_bitmaps, "other")
        .filter(is_candidate)
        .select("node", "other")
    )


def _confirm(
    pairs: DataFrame, sets: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose exact Jaccard similarity meets the threshold."""
    other_sets = sets.selectExpr(
        "node AS other", "size AS other_size", "shingles AS other_shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    is_similar = F.exists(
        F.array(overlap),
        lambda x: jaccard.reached(x, F.col("size"), F.col("other_size")),
    )
    return (
        pairs.join(sets, "node")
        .join(other_sets, "other")
        .filter(is_similar)
        .select("node", "other")
    )


def _merge_bucket_components(
    bucket_members: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    jaccard: _JaccardThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Merge components that are connected by a similar pair within a bucket.

    A node that belongs in a large component would match most of its members. To avoid generating
    all those pairs, the first pass tests only each component's best candidates, and the second
    tests all members only for components that are still separate.
    """
    bucket_status = (
        _with_root(bucket_members, roots)
        .groupBy("bucket")
        .agg(_spans_multiple_components())
    )
    unresolved_nodes = (
        join_summary(bucket_members, bucket_status.filter("open"), "bucket")
        .select("node")
        .distinct()
    )
    prefixes = _prefixes(
        sets.join(_with_root(unresolved_nodes, roots), "node"), jaccard
    )
    prefixes = scratch.table(prefixes.join(sets.select("node", "parities"), "node"))
    if prefixes.isEmpty():
        return roots
    for only_best in (True, False):
        pairs = _prefix_pairs(_with_root(prefixes, roots), jaccard, only_best)
        with session_settings(sets.sparkSession, _JOIN_CODEGEN_CONF):
            pairs = scratch.table(_prefilter_pairs(pairs, sets, jaccard))
        edges = scratch.table(_confirm(pairs, sets, jaccard))
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))
    return roots


def _prefixes(sets: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Return each node's prefix shingles for prefix filtering.

    A prefix shingle could be the rarest one shared with a similar node in another component. Only
    shingles that occur in multiple components are considered. ``rest`` is the suffix length: the
    number of such shingles in the node from this one onward, in ascending frequency order. It is
    an upper bound on the overlap.
    """
    node_shingles = sets.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), _spans_multiple_components()
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
    )
    return (
        join_summary(
            node_shingles.drop("root"), shingle_counts.filter("open"), "shingle"
        )
        .select("shingle", "node", "size", suffix_length.cast("long").alias("rest"))
        .filter(jaccard.reached(F.col("rest"), F.col("size"), F.col("rest")))
    )


def _prefix_pairs(
    entries: DataFrame, jaccard: _JaccardThreshold, only_best: bool
) -> DataFrame:
    """Return cross-component candidate pairs that share a prefix shingle.

    Pairs must pass the positional and bitmap filters. Nodes with the same component and set size
    are grouped, and each group is tested using its maximum suffix length (``rest``).
    """
    best_entry = F.max_by(F.struct("node", "rest", "parities"), "rest").alias("best")
    size_groups = (
        entries.groupBy("shingle", "root", "size")
        .agg(best_entry, (F.count("*") > 1).alias("several"))
        .select("shingle", "root", "size", "several", "best.*")
    )
    size = F.col("size")
    other_size = F.col("other_size")

    def select_smaller_side(rows: DataFrame) -> DataFrame:
        """Filter to rows that can be a pair's smaller set and prefix non-key columns with ``other_``.

        The smaller set needs a longer suffix, which few nodes from other components have.
        """
        renames = {name: f"other_{name}" for name in rows.columns if name != "shingle"}
        return rows.filter(
            jaccard.reached(F.col("rest"), size, size)
        ).withColumnsRenamed(renames)

    positional_filter = jaccard.reached(F.least("rest", "other_rest"), size, other_size)
    min_difference = difference_lower_bound("parities", "other_parities")
    bitmap_filter = jaccard.allows(min_difference, size, other_size)
    pairs = (
        join_summary(
            size_groups if only_best else entries,
            select_smaller_side(size_groups),
            "shingle",
        )
        .filter("root != other_root AND size >= other_size")
        .filter(positional_filter)
    )
    if not only_best:
        join_keys = ["shingle", "other_root", "other_size"]
        pairs = pairs.filter(F.col("other_several") | bitmap_filter)
        pairs = pairs.select("node", "size", "rest", "parities", *join_keys)
        pairs = pairs.join(select_smaller_side(entries), join_keys).filter(
            positional_filter
        )
    endpoints = F.greatest("node", "other_node"), F.least("node", "other_node")
    return (
        pairs.filter(bitmap_filter).select(*endpoints).toDF("node", "other").distinct()
    )


def _assign_components(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    representatives = nodes.groupBy("root").agg(_min_key().alias("leader"))
    set_representatives = join_summary(nodes, representatives, "root").select(
        "set_id", "leader"
    )
    return (
        signatures.join(set_representatives, "set_id", "left")
        .withColumn("leader", F.coalesce("leader", "key"))
        .selectExpr(
            "key.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "key",
            "leader",
        )
    )

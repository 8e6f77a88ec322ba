"""Detect and remove training documents that share n-grams with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.documents import get_document_text, exclude_documents
from claimflow.llm.phrase_index import PhraseIndex, build_postings, extract_terms
from claimflow.llm.scratch import ScratchSpace
from claimflow.operators.skew import join_summary


def build_benchmark_ngrams(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return each item's n-grams of ``window`` terms as phrases. A shorter item is one phrase."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.select(
        benchmark_df["item_id"].alias("phrase_id"),
        extract_terms(get_document_text(benchmark_df)).alias("terms"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("terms", start, window))
    return items_df.select("phrase_id", F.explode(ngrams).alias("terms"))


def measure_contamination(
    index: PhraseIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with ``benchmark_df`` (``item_id``, ``text``).

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching
    n-gram), the matched ``spans`` and their ``item_ids``, sorted as strings. A match may contain up
    to ``slop`` inserted words.

    Null and empty texts have no words in either input, and long texts are searched in full. Items
    with a null ID count toward ``n_hit`` but are omitted from ``item_ids``. Duplicate items count
    once, while duplicate documents each get a row. An empty benchmark produces no matches, and an
    empty index produces no rows.
    """
    matches_df = (
        index.search(build_benchmark_ngrams(benchmark_df, window), slop)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("phrase_id")).alias("item_ids"),
        )
    )
    return (
        join_summary(index.documents(), matches_df, "key", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .select(
            "key.doc_id",
            "n_words",
            _count_covered_words("spans").alias("n_hit"),
            "spans",
            "item_ids",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows in which ``measure_contamination`` finds a match, leaving the rest unchanged."""
    with ScratchSpace(docs_df.sparkSession) as scratch:
        index = PhraseIndex(scratch.table(build_postings(docs_df)))
        return exclude_documents(
            docs_df, index.search(build_benchmark_ngrams(benchmark_df, window), slop)
        )


def _count_covered_words(spans_col: str) -> Column:
    """Count the words in the union of the sorted spans."""

    def build_state(total: Column, max_end: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reached, span.end)
        return build_state(
            acc.total + max_end - F.greatest(acc.reached, span.start), max_end
        )

    return F.aggregate(spans_col, build_state(F.lit(0), F.lit(0)), merge_span).total

"""Document schema and helpers shared by all corpus operators.

A document is a row with an integer ``doc_id`` and a ``text``; null text is treated as empty. Each
operator selects only the columns it needs, so extra columns cannot collide with its own, and
filters pass them through unchanged. Results are joined back on the document *key*: the id plus a
hash of the text. Ids may therefore be null or duplicated, and rows with the same key share results.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Whitespace (for use inside a regex character class) and the two token patterns operators use.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def get_document_text(docs: DataFrame) -> Column:
    """Return the text column, with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def get_document_key(docs: DataFrame) -> Column:
    """Return each row's join key. It is a struct, so it matches even when the id is null."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(get_document_text(docs)).alias("text_hash"),
    )


def keyed(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``key``, ``text`` and any ``extra_cols``."""
    return docs.select(
        get_document_key(docs).alias("key"),
        get_document_text(docs).alias("text"),
        *extra_cols,
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``rejected``, with columns unchanged."""
    rejected_keys = rejected.select(F.col("key").alias("rejected"))
    return docs.join(
        rejected_keys, get_document_key(docs) == rejected_keys["rejected"], "left_anti"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )

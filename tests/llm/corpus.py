"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key size start end spans score node root leader doc origin rejected lines dropped label "
    "quality features n_words term segment bucket slot tokens parts whole"
).split() + ["with.dot"]
# Only ASCII whitespace delimits words; no-break space, next-line and separators below 0x20 do not.
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one"]
EDGE_CASE_TEXTS += ["Ünï\xa0cödé İ K\x85x 😀\x00 \x1c y", "x" * 70_000]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def text(seed: int, length: int, vocabulary: int = 5000) -> str:
    return " ".join(generate_words(seed, length, vocabulary))


def lower(value: str | None) -> str:
    return (value or "").translate(_ASCII_LOWERCASE_TABLE)


def words(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def terms(value: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(value))


def windows(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]

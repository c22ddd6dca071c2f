"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

# A word is a sequence of any characters other than the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_THRESHOLD_BYTES = 32 << 20


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName = "text", pattern: str = WORD_PATTERN) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def row_key() -> Column:
    """Hash a document's id and text into a non-null key that distinguishes rows sharing an id."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("row_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``doc_id``, ``text`` and ``row_key`` of each document."""
    return docs.select(F.col("doc_id").cast("bigint"), "text", row_key())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), body)[0]


def count_partitions(total_size: ColumnOrName, partition_size: int) -> Column:
    """Return the number of partitions of about ``partition_size`` needed to hold ``total_size``."""
    return F.ceil(as_column(total_size) / partition_size)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly estimate a DataFrame's size, and add a broadcast hint if it is at most ``BROADCAST_THRESHOLD_BYTES``."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df

"""Line-level deduplication using content-defined chunking.

Each line is hashed, and a rolling hash covers the last few line hashes. A chunk ends where the
rolling hash is a local minimum (Bjørner, Blass and Gurevich, "Content-dependent chunking for
differential compression, the local maximum approach", 2010). Boundaries therefore depend only on
nearby lines, and chunks have a minimum length. Chunks are matched across the corpus by hash, and
removed only after a byte-for-byte comparison with the first occurrence. Only built-in Spark SQL
functions are used.

Every duplicate chunk is detected, but not every duplicate line: only the interior of a passage is
chunked identically in every context. A boundary depends on ``2 * min_lines + hash_lines - 2`` lines
(four by default), so a block needs at least ``min_lines`` more (six in total by default) to contain a
chunk that is independent of the surrounding lines. Shorter blocks, and the edges of longer ones, are
removed only if their boundaries happen to align, so they are often retained. A run of identical lines
has no interior local minimum, so it is not split and is removed only if its whole chunk is a duplicate.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, alias_columns
from tillhouse.llm.columns import WORD_PATTERN, select_keyed_texts, let
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_ROW_KEY_COLUMNS = ("doc_id", "row_key")


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, hash_lines: int = 2
) -> DataFrame:
    """Deduplicate line chunks across documents ``(doc_id, text)``, keeping the first occurrence.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_chunks``,
    ``n_removed_lines`` and ``n_removed_chunks``. Other columns are ignored.

    The first occurrence is the earliest one in the document with the lowest id. Null ids sort last,
    texts that share an id are ordered by their hash, and exact duplicate rows get the same result.
    Whitespace-only chunks and texts of fewer than ``min_lines`` lines are never removed. Null and empty
    texts have zero lines and are returned unchanged. The line delimiter is ``\\n``.

    Args:
        min_lines: Minimum number of lines per chunk; the average is ``2 * min_lines - 1``.
        hash_lines: Window size of the rolling hash, in lines.
    """
    if min_lines < 2 or hash_lines < 1:
        raise ValueError(
            "A chunk has at least two lines, and the rolling hash covers at least one."
        )
    texts = select_keyed_texts(docs)
    chunks = line_chunks("text", min_lines, hash_lines)

    exploded = texts.select(
        *_ROW_KEY_COLUMNS, F.posexplode(chunks).alias("place", "chunk")
    )
    eligible = exploded.filter(
        (_line_count(F.col("chunk")) >= min_lines) & F.col("chunk").rlike(WORD_PATTERN)
    )
    occurrences = materialize(
        eligible.select(*_ROW_KEY_COLUMNS, "place", F.xxhash64("chunk").alias("hash"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("last"), *_ROW_KEY_COLUMNS, "place")
    hash_counts = occurrences.groupBy("hash").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    duplicate_hashes = materialize(hash_counts.filter(F.col("copies") > 1))

    first_positions = _group_occurrences_by_row(
        duplicate_hashes.select("first.*", "hash"), "hash"
    )
    original_chunks = let(
        chunks,
        lambda arr: F.transform(
            "listed", lambda x: x.withField("original", arr[x.place])
        ),
    )
    originals = lookup_join(
        texts, first_positions, "row_key", how="inner", where=_doc_id_join_condition()
    ).select(F.inline(original_chunks))

    first_occurrences = duplicate_hashes.join(
        originals.drop("place").distinct(), "hash"
    )
    candidates = _group_occurrences_by_row(
        lookup_join(
            occurrences,
            first_occurrences,
            "hash",
            how="inner",
            where=sort_key != F.col("first"),
        ),
        "original",
    )
    with_candidates = lookup_join(
        texts, candidates, "row_key", where=_doc_id_join_condition()
    )
    return with_candidates.select(
        "doc_id", F.inline(F.array(let(chunks, _remove_confirmed_duplicates)))
    )


def line_chunks(text: ColumnOrName, min_lines: int = 2, hash_lines: int = 2) -> Column:
    """Split a text into an array of chunks. Joining them with newlines reproduces the text."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        return F.transform(
            hashes,
            lambda _, i: F.xxhash64(*(F.get(hashes, i - n) for n in range(hash_lines))),
        )

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(line_number: Column) -> Column:
            current = F.get(hashes, line_number - 1)
            offsets = range(1, min_lines)
            local_min_checks = (
                (current < F.get(hashes, line_number - 1 - n))
                & (current <= F.get(hashes, line_number - 1 + n))
                for n in offsets
            )
            return (line_number == F.size(hashes)) | reduce(
                and_, local_min_checks, line_number <= F.size(hashes) - min_lines
            )

        return F.filter(F.sequence(F.lit(1), F.size(hashes)), is_boundary)

    def build_chunks(lines: Column) -> Column:
        def join_lines(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(lines, start + 1, end - start), "\n")

        def split_at(boundaries: Column) -> Column:
            return F.transform(
                boundaries,
                lambda end, i: join_lines(
                    F.coalesce(F.get(boundaries, i - 1), F.lit(0)), end
                ),
            )

        line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return let(
            let(let(line_hashes, compute_rolling_hashes), find_boundaries), split_at
        )

    return F.when(
        F.octet_length(text) > 0, let(F.split(text, "\n"), build_chunks)
    ).otherwise(F.array())


def _line_count(chunk: Column) -> Column:
    return F.octet_length(chunk) - F.octet_length(F.replace(chunk, F.lit("\n"))) + 1


def _group_occurrences_by_row(occurrences: DataFrame, value_column: str) -> DataFrame:
    """Collect each corpus row's chunk positions and their values into the ``listed`` array."""
    grouped = occurrences.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("place", value_column)).alias("listed")
    )
    return grouped.withColumnRenamed("doc_id", "listed_id")


def _doc_id_join_condition() -> Column:
    """Compare ids so that both joins read the same columns of the texts and can reuse one shuffle."""
    return ~F.coalesce(F.col("doc_id") != F.col("listed_id"), F.lit(False))


def _remove_confirmed_duplicates(chunks: Column) -> Column:
    """Drop chunks that equal their original in ``listed``, returning the remaining text and counts as a struct."""

    def count_lines(positions: Column) -> Column:
        return F.aggregate(
            positions,
            F.lit(0).cast("bigint"),
            lambda acc, pos: acc + _line_count(chunks[pos]),
        )

    def build_result(removed_positions: Column) -> Column:
        positions = F.transform(chunks, lambda _, pos: pos)
        remaining_text = F.array_join(
            F.transform(
                F.array_except(positions, removed_positions), lambda pos: chunks[pos]
            ),
            "\n",
        )
        columns = alias_columns(
            text=F.when(F.isnotnull("text"), remaining_text),
            n_lines=count_lines(positions),
            n_chunks=F.size(chunks).cast("bigint"),
            n_removed_lines=count_lines(removed_positions),
            n_removed_chunks=F.size(removed_positions).cast("bigint"),
        )
        return F.struct(*columns)

    confirmed = F.filter(
        "listed", lambda candidate: F.get(chunks, candidate.place) == candidate.original
    )
    return let(F.coalesce(confirmed.place, F.array()), build_result)

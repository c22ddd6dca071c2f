"""Quality rules that reject documents which diverge from every language's reference distribution.

A language's reference consists of two typical histograms of its documents: one over character classes
and one over its most common words, with an extra out-of-vocabulary bin. Tables, markup, all-caps text
and keyword lists are far from every reference in Jensen-Shannon distance.

Short documents diverge from their reference through sampling noise alone. To account for this, very
short documents are not compared at all, and for the rest the thresholds are widened by the expected
divergence of a sample of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.llm.batches import (
    ranges_to_mask,
    distinct_in_runs,
    find_sorted,
    list_array,
    positions_in_runs,
    split_batches,
    run_start_mask,
    run_sums,
    none_if_empty,
)
from tillhouse.llm.characters import (
    CHAR_CLASSES,
    CONTINUATION,
    classify_bytes,
    histograms,
)
from tillhouse.llm.columns import broadcast_if_small
from tillhouse.llm.hashing import (
    TokenizedTexts,
    hash_byte_ranges,
    find_repeated_hashes,
    rolling_hashes,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import ScratchTables, materialize

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_FIELDS = {
    **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
    "base_failed": "boolean",
    "kept": "boolean",
    "nearest_lang": "string",
    "class_distance": "double",
    "word_distance": "double",
}
_REPEAT_NGRAM_SIZE = 3
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing

# Shares are quantized to this many steps so that sums are order-independent and medians see few distinct values.
_SHARE_QUANTIZATION_STEPS = 1 << 12

# A lower bound must exceed the best result by this margin, so that rounding error cannot prune a reference.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality rules.

    Attributes:
        min_words: Shorter documents fail the base rules, and are excluded from comparison and fitting.
        max_repeat_percent: Maximum percentage of words in trigrams that repeat within the document.
        class_distance, word_distance: Maximum distance of a long document from a reference, from 0 to 1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    class_distance: float = 0.22
    word_distance: float = 0.27


def fit_language_references(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    vocabulary_size: int = 24,
    min_documents: int = 5,
) -> DataFrame:
    """Fit a reference distribution for each language from all documents ``(text, lang)``.

    Returns a materialized table of ``lang``, its count of distinct ``documents``, the sorted hashes of its
    top ``words`` by document frequency, ``class_shares`` and ``word_shares``. Distinct texts are weighted
    equally in the shares. Null languages and those with fewer than ``min_documents`` get no reference.
    """
    texts = docs.select("text", F.col("lang").cast("string")).where(F.isnotnull("lang"))
    doc_frequencies = texts.mapInArrow(
        _count_document_frequencies, "lang string, word bigint, documents bigint"
    )
    doc_frequencies = doc_frequencies.groupBy("lang", "word").agg(
        F.sum("documents").alias("documents")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("documents"), "word")
    )
    top_words = doc_frequencies.withColumn("rank", rank).where(
        F.col("rank") <= vocabulary_size
    )

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(_split_by_language(batches)):
            words = TokenizedTexts(batch["text"])
            bin_counts = _count_char_classes(words), _count_vocabulary_words(
                words, words.hashes(lower=True), batch["words"][0].as_py()
            )
            quantized = np.rint(
                _SHARE_QUANTIZATION_STEPS
                * np.hstack([*map(_normalize_counts, bin_counts)])
            ).astype(np.int32)
            quantized_lists = list_array(
                quantized.ravel(), np.full(len(batch), quantized.shape[1])
            )
            yield batch.select(["lang", "hash"]).append_column(
                "steps", quantized_lists
            ).filter(words.counts >= thresholds.min_words)

    with ScratchTables() as scratch:
        vocabularies = scratch.write(
            top_words.groupBy("lang").agg(
                F.sort_array(F.collect_list("word")).alias("words")
            )
        )
        hashed = texts.withColumn("hash", F.xxhash64("text"))
        rows = lookup_join(
            hashed, broadcast_if_small(vocabularies), "lang", how="inner"
        )
        profiles = rows.mapInArrow(
            compute_profiles, "lang string, hash bigint, steps array<int>"
        ).distinct()
        distributions = _aggregate_distributions(profiles).where(
            F.col("documents") >= min_documents
        )
        return materialize(distributions.join(vocabularies, "lang"))


def apply_rules(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    major_languages: int = 8,
    block_references: int = 4096,
) -> DataFrame:
    """Add quality metrics and a verdict to documents with a ``text``, replacing columns of the same name.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in trigrams that repeat within the text.
    - ``base_failed``: whether the document is too short or too repetitive.
    - ``nearest_lang``, ``class_distance``, ``word_distance``: the best-matching reference. All are null
      if the document is too short or there is no reference, in which case only the base rules apply.
    - ``kept``: whether it passes the base rules and both distances are within their thresholds.

    Rows are evaluated independently, and a null text has no words. Words and lines are compared by 64-bit hashes.
    The nearest reference is chosen regardless of the document's ``lang``, which may be null or wrong.
    Ties go to the language with more documents. The arguments below affect performance, never the result.

    Args:
        major_languages: Number of largest languages to compare with every document. Each remaining
            language is pruned where a lower bound proves that it cannot be nearer.
        block_references: Number of references that a task holds at once. Each additional block takes
            another pass, for which the documents are written to shared storage.
    """
    if block_references < 1:
        raise ValueError("A block holds at least one reference.")
    sorted_references = (
        row.asDict()
        for row in references.orderBy(F.desc("documents"), "lang").toLocalIterator()
    )
    blocks = iter(lambda: list(islice(sorted_references, block_references)), [])

    rows = docs.drop(*_VERDICT_FIELDS).select(F.struct("*").alias("row"))
    scored = rows.withColumn(
        "verdict",
        _build_verdict_column(
            next(blocks, []), major_languages, thresholds, F.lit(np.inf)
        ),
    )
    if remaining_blocks := none_if_empty(blocks):
        scored = _update_verdicts(scored, remaining_blocks, thresholds)
    return scored.select("row.*", *(f"verdict.{name}" for name in _VERDICT_FIELDS))


def jensen_shannon(distributions: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row and a reference distribution."""

    def entropy(values: np.ndarray) -> np.ndarray:
        return -(values * np.log2(np.where(values > 0, values, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((distributions + reference) / 2)
            - (entropy(distributions) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _aggregate_distributions(profiles: DataFrame) -> DataFrame:
    """Aggregate document profiles into character-class and word distributions per language.

    Classes use the median, which is robust to outliers. Words use the mean, as most are absent from a short text.
    """
    is_class = F.col("bin") < len(CHAR_CLASSES)
    median_or_mean = F.coalesce(
        F.median(F.when(is_class, F.col("steps"))), F.sum("steps") / F.count("*")
    )
    bins = profiles.select("lang", F.posexplode("steps").alias("bin", "steps")).groupBy(
        "lang", "bin"
    )
    bins = bins.agg(*alias_columns(documents=F.count("*"), typical=median_or_mean))
    total = F.sum("typical").over(
        Window.partitionBy("lang", is_class)
        .orderBy("bin")
        .rowsBetween(*_UNBOUNDED_FRAME)
    )
    bins = bins.withColumn("share", F.col("typical") / F.greatest(total, F.lit(1)))

    def collect_histogram(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("bin", "share")))
        ).share

    histogram_aggs = alias_columns(
        class_shares=collect_histogram(is_class),
        word_shares=collect_histogram(~is_class),
    )
    return bins.groupBy("lang", "documents").agg(*histogram_aggs)


def _build_verdict_column(
    references: list[dict],
    major_languages: int,
    thresholds: QualityThresholds,
    prior_excess: Column,
) -> Column:
    """Build the verdict and ``excess`` for each ``row``, using only references with an excess below ``prior_excess``."""

    @F.arrow_udf(
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in (_VERDICT_FIELDS | {"excess": "double"}).items()
        )
    )
    def score_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, excess in batches:
            chunks = split_batches([pa.record_batch({"text": texts, "excess": excess})])
            yield pa.concat_arrays(
                [
                    _compute_verdicts(
                        chunk["text"],
                        chunk["excess"],
                        references,
                        major_languages,
                        thresholds,
                    )
                    for chunk in chunks
                ]
            )

    return score_texts("row.text", prior_excess)


def _update_verdicts(
    scored: DataFrame, blocks: Iterator[list[dict]], thresholds: QualityThresholds
) -> DataFrame:
    """Replace each ``verdict`` for which one of the blocks has a nearer reference."""
    best_verdict = F.when(F.isnotnull("other.nearest_lang"), F.col("other")).otherwise(
        F.col("verdict")
    )
    with ScratchTables() as scratch:
        previous_tables: list[DataFrame] = []
        for block in blocks:
            table = scratch.write(scored)
            scratch.release(*previous_tables)
            previous_tables = [table]
            compared = table.withColumn(
                "other",
                _build_verdict_column(block, 0, thresholds, F.col("verdict.excess")),
            )
            scored = compared.select("row", best_verdict.alias("verdict"))
        return materialize(scored)


def _compute_verdicts(
    texts: pa.Array,
    prior_excess: pa.Array,
    references: list[dict],
    major_languages: int,
    thresholds: QualityThresholds,
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    class_counts = _count_char_classes(words)
    count_words = _make_word_counter(words)
    metrics = _compute_metrics(words, class_counts)
    has_min_words = words.counts >= thresholds.min_words
    base_failed = ~has_min_words | (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * words.counts
    )

    # The excess is the larger of the two distance-to-threshold ratios.
    min_excess = prior_excess.to_numpy().copy()
    nearest_lang = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    for rank, reference in enumerate(references):
        word_counts = count_words(reference["words"])
        lower_bound = (
            0
            if rank < major_languages
            else _excess_lower_bound(
                word_counts, reference["word_shares"], thresholds.word_distance
            )
        )
        rows = np.flatnonzero(
            has_min_words & (lower_bound <= min_excess + _ROUNDING_TOLERANCE)
        )
        if not len(rows):
            continue
        class_distance, class_excess = _compare_to_reference(
            class_counts[rows], reference["class_shares"], thresholds.class_distance
        )
        word_distance, word_excess = _compare_to_reference(
            word_counts[rows], reference["word_shares"], thresholds.word_distance
        )
        excess = np.maximum(class_excess, word_excess)
        is_nearer = excess < min_excess[rows]
        min_excess[rows[is_nearer]], nearest_lang[rows[is_nearer]] = (
            excess[is_nearer],
            reference["lang"],
        )
        distances[:, rows[is_nearer]] = (
            class_distance[is_nearer],
            word_distance[is_nearer],
        )

    verdict = {
        "base_failed": base_failed,
        "kept": ~base_failed & ((min_excess <= 1) | np.isinf(min_excess)),
        "nearest_lang": pa.array(nearest_lang, pa.string()),
        "class_distance": pa.array(distances[0], from_pandas=True),
        "word_distance": pa.array(distances[1], from_pandas=True),
        "excess": min_excess,
    }
    return pa.record_batch(metrics | verdict).to_struct_array()


def _compare_to_reference(
    counts: np.ndarray, reference: list[float], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance from a reference, and its ratio to the length-adjusted threshold."""
    distance = jensen_shannon(_normalize_counts(counts), np.array(reference))
    return distance, distance / _adjust_limit_for_length(threshold, counts)


def _excess_lower_bound(
    counts: np.ndarray, reference: list[float], threshold: float
) -> np.ndarray:
    """Return a lower bound on the excess by merging all bins but the last, which never increases the distance."""
    merged = np.column_stack([counts[:, :-1].sum(axis=1), counts[:, -1]])
    return jensen_shannon(
        _normalize_counts(merged), np.array([sum(reference[:-1]), reference[-1]])
    ) / _adjust_limit_for_length(threshold, counts)


def _adjust_limit_for_length(threshold: float, counts: np.ndarray) -> np.ndarray:
    sampling_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(threshold**2 + sampling_divergence)


def _compute_metrics(
    words: TokenizedTexts, class_counts: np.ndarray
) -> dict[str, np.ndarray]:
    space, line_break, markup = (
        class_counts[:, CHAR_CLASSES.index(name)]
        for name in ("space", "line_break", "markup")
    )
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    repeat_starts = starts[
        np.concatenate(
            find_repeated_hashes(
                rolling_hashes(words.hashes(), _REPEAT_NGRAM_SIZE)[starts],
                words.owners[starts],
            )
        )
    ]
    repeat_counts = run_sums(
        ranges_to_mask(
            repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE, len(words.starts)
        ),
        words.counts,
    )
    values = (
        words.counts,
        class_counts.sum(axis=1) - space - line_break,
        markup,
        _count_duplicate_lines(words),
        repeat_counts,
    )
    return dict(zip(_METRIC_COLUMNS, values))


def _count_duplicate_lines(words: TokenizedTexts) -> np.ndarray:
    line_breaks = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_offsets[:-1], line_breaks + 1]))
    ends = np.sort(np.concatenate([words.text_offsets[1:], line_breaks]))
    first_words = np.searchsorted(words.starts, starts)
    has_word = first_words < np.searchsorted(words.starts, ends)
    text_indices = words.owners[first_words[has_word]]
    _, duplicate_indices = find_repeated_hashes(
        hash_byte_ranges(words.data, starts[has_word], ends[has_word]), text_indices
    )
    return np.bincount(text_indices[duplicate_indices], minlength=len(words.counts))


def _split_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into single-language batches."""
    for batch in batches:
        lang_indices = batch["lang"].dictionary_encode().indices.to_numpy()
        order = np.argsort(lang_indices, kind="stable")
        yield from map(
            batch.take,
            np.split(order, np.flatnonzero(run_start_mask(lang_indices[order])))[1:],
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies for each language and word."""
    for batch in _split_by_language(batches):
        tokenized_chunks = (
            TokenizedTexts(chunk["text"]) for chunk in split_batches([batch])
        )
        distinct_hashes = [
            distinct_in_runs(words.hashes(lower=True), words.counts)[0]
            for words in tokenized_chunks
        ]
        word_hashes, doc_counts = np.unique(
            np.concatenate(distinct_hashes).view(np.int64), return_counts=True
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(batch["lang"][0], len(word_hashes)),
                "word": word_hashes,
                "documents": doc_counts,
            }
        )


def _count_char_classes(words: TokenizedTexts) -> np.ndarray:
    return histograms(
        classify_bytes(words.data), np.diff(words.text_offsets), CONTINUATION + 1
    )[:, :CONTINUATION]


def _count_vocabulary_words(
    words: TokenizedTexts, hashes: np.ndarray, vocabulary: list[int]
) -> np.ndarray:
    """Count each word of a sorted vocabulary per text, with a final bin for out-of-vocabulary words."""
    in_vocabulary, vocabulary_indices = find_sorted(
        np.array(vocabulary, np.int64), hashes.view(np.int64)
    )
    bins = np.full(len(hashes), len(vocabulary))
    bins[in_vocabulary] = vocabulary_indices
    return histograms(bins, words.counts, len(vocabulary) + 1)


def _make_word_counter(words: TokenizedTexts) -> Callable[[list[int]], np.ndarray]:
    """Return an equivalent of ``_count_vocabulary_words`` for reuse across many vocabularies.

    The word hashes are sorted once, so each call reads only the words in its vocabulary.
    """
    hashes = words.hashes(lower=True).view(np.int64)
    order = np.argsort(hashes)
    hashes, text_indices = hashes[order], words.owners[order].astype(np.int64)

    def count_words(vocabulary: list[int]) -> np.ndarray:
        vocabulary_hashes = np.array(vocabulary, np.int64)
        num_bins = len(vocabulary) + 1
        run_starts = np.searchsorted(hashes, vocabulary_hashes)
        run_lengths = np.searchsorted(hashes, vocabulary_hashes, "right") - run_starts
        bins = np.repeat(np.arange(len(vocabulary_hashes)), run_lengths)
        flat_indices = (
            text_indices[run_starts[bins] + positions_in_runs(run_lengths)] * num_bins
            + bins
        )
        counts = np.bincount(
            flat_indices, minlength=len(words.counts) * num_bins
        ).reshape(-1, num_bins)
        counts[:, -1] = words.counts - counts.sum(axis=1)
        return counts

    return count_words


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

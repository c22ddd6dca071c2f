"""A k-nearest-neighbours (k-NN) classifier for text quality.

Each text is a bag of terms from three equally weighted feature groups: words, character-class
bigrams, and the gaps between repeated words and word trigrams. Latent semantic analysis
(Deerwester et al., 1990) reduces the dimensionality of the term vectors. The labelled vectors
are broadcast, and each task multiplies blocks of its document vectors by all of them, so the
neighbour search is exact and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.llm.batches import list_array, iter_slice_bounds, split_batches
from tillhouse.llm.characters import CONTINUATION, classify_bytes, histograms
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.hashing import TokenizedTexts, find_repeated_hashes, rolling_hashes
from tillhouse.operators.joins import lookup_join

_WORD_TERMS = 512
_PAIR_TERMS = (CONTINUATION + 1) ** 2
_GAP_TERMS = 16
_GAP_WIDTHS = (1, 3)
NUM_TERMS = _WORD_TERMS + _PAIR_TERMS + len(_GAP_WIDTHS) * _GAP_TERMS

# Latent vectors are scaled to this norm and rounded to integers. Their dot products are then exact
# in float32, so a text's score does not depend on which block it is processed in.
_VECTOR_NORM = 2048
_DOT_PRODUCTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class NeighbourClassifier:
    """A fitted k-NN model holding the latent projection and the projected training examples.

    Attributes:
        directions: Projection matrix with one column of term weights per latent dimension.
        examples, labels: The latent vector of each example, and its label from 0 to 1.
        neighbours: The number of neighbours, k. Examples tied with the k-th nearest are also included.
    """

    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text in a small batch."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = _project_to_latent(term_weights(texts), self.directions)
        scores = np.full(len(texts), self.labels.mean())
        norms = np.maximum(np.linalg.norm(self.examples, axis=1), 1)
        kth = -min(self.neighbours, len(self.labels))
        block_size = max(_DOT_PRODUCTS_PER_BATCH // len(self.labels), 1)
        for start in range(0, len(texts), block_size):
            block = slice(start, start + block_size)
            # The text vector's norm cancels out of the weighted mean, so there is no need to divide by it.
            cosines = vectors[block] @ self.examples.T / norms
            text_indices, example_indices = np.nonzero(
                cosines >= np.maximum(np.partition(cosines, kth)[:, [kth]], 1e-6)
            )
            weights = cosines[text_indices, example_indices]
            label_sums, weight_sums = (
                np.bincount(text_indices, values, len(cosines))
                for values in (weights * self.labels[example_indices], weights)
            )
            np.divide(label_sums, weight_sums, out=scores[block], where=weight_sums > 0)
        return scores


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 7,
) -> NeighbourClassifier:
    """Fit a classifier on documents ``(doc_id, text)`` and their 0 or 1 ``labels`` ``(doc_id, label)``.

    Null ids and null labels are skipped. Duplicate texts become one example with the mean of their labels.

    Args:
        max_examples: Maximum number of labelled texts; those with the smallest hashes are kept. This bounds
            the data collected (``NUM_TERMS`` floats per example) and broadcast (``dimensions`` floats per example).
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("max_examples, dimensions and neighbours must be positive.")
    features_df = _select_training_examples(docs, labels, max_examples).mapInArrow(
        _vectorize_batches, "hash long, label double, terms array<float>"
    )
    sample = features_df.toArrow().sort_by("hash")
    terms = sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    directions = np.linalg.eigh((terms.T @ terms).astype(float))[1][:, ::-1][
        :, : min(dimensions, len(terms))
    ].copy()
    return NeighbourClassifier(
        directions,
        _project_to_latent(terms, directions),
        sample["label"].to_numpy(),
        neighbours,
    )


def add_scores(docs: DataFrame, classifier: NeighbourClassifier) -> DataFrame:
    """Add ``score``: the mean label of the full ``text``'s nearest neighbours, weighted by cosine similarity.

    The score depends only on the text. Null and blank texts have no neighbours and get the mean of all labels.
    With no training examples, every score is 0.5. Other columns are kept; an existing ``score`` is replaced.
    """
    # Broadcast plain arrays, which executors can unpickle without this library installed.
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(classifier))

    @F.arrow_udf("double")
    def neighbour_vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = NeighbourClassifier(**broadcast_fields.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        model.scores(texts[start:end])
                        for start, end in iter_slice_bounds(texts)
                    ]
                )
            )

    return docs.withColumn("score", neighbour_vote("text"))


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return per-text square roots of relative term frequencies within each feature group. Blank texts get zeros."""
    words = TokenizedTexts(texts)
    hashes = words.hashes(lower=True)
    classes = classify_bytes(words.data)
    prev_classes = np.roll(classes, 1)
    prev_classes[words.text_offsets[:-1][np.diff(words.text_offsets) > 0]] = (
        CONTINUATION
    )
    feature_groups = (
        histograms((hashes % _WORD_TERMS).view(np.int64), words.counts, _WORD_TERMS),
        histograms(
            prev_classes * (CONTINUATION + 1) + classes,
            np.diff(words.text_offsets),
            _PAIR_TERMS,
        ),
        np.hstack(
            [
                _repeat_gap_histograms(words, hashes, ngram_size)
                for ngram_size in _GAP_WIDTHS
            ]
        ),
    )
    frequencies = np.hstack(
        [
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            for counts in feature_groups
        ]
    )
    return np.sqrt(frequencies, dtype=np.float32) * (words.counts > 0)[:, None]


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Select at most ``limit`` distinct texts with their ``hash`` and ``label``. Only those texts are shuffled."""
    texts = docs.select(
        "doc_id", *alias_columns(text=text_or_empty(), hash=F.xxhash64(text_or_empty()))
    )
    label_counts = labels.groupBy("doc_id").agg(
        *alias_columns(ones=F.sum(F.col("label").cast("int")), votes=F.count("label"))
    )
    labelled_df = lookup_join(
        texts.drop("text"),
        label_counts.filter(F.col("votes") > 0),
        "doc_id",
        how="inner",
    )
    sample_df = (
        labelled_df.groupBy("hash")
        .agg((F.sum("ones") / F.sum("votes")).alias("label"))
        .orderBy("hash")
        .limit(limit)
    )
    return texts.drop("doc_id").join(F.broadcast(sample_df), "hash").distinct()


def _vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        terms = list_array(
            term_weights(batch["text"]).ravel(), np.full(len(batch), NUM_TERMS)
        )
        yield pa.record_batch(
            {"hash": batch["hash"], "label": batch["label"], "terms": terms}
        )


def _repeat_gap_histograms(
    words: TokenizedTexts, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count each text's n-grams by distance to their previous occurrence: unseen, 1, 2-3, 4-7, ... words."""
    starts = words.window_starts(ngram_size)
    earlier, later = find_repeated_hashes(
        rolling_hashes(hashes, ngram_size)[starts], words.owners[starts]
    )
    bins = np.zeros(len(starts), np.int64)
    bins[later] = np.minimum(np.frexp(later - earlier)[1], _GAP_TERMS - 1)
    return histograms(bins, np.maximum(words.counts - ngram_size + 1, 0), _GAP_TERMS)


def _project_to_latent(terms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    vectors = terms @ directions
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.rint(vectors * (_VECTOR_NORM / norms)).astype(np.float32)

"""Cross-document substring deduplication using fixed-size blocks as anchors.

Any passage of ``window`` words contains a complete block of half that length, regardless of block
alignment. Only non-overlapping blocks therefore need to be indexed (Bentley and McIlroy, "Data
compression using long common strings", 1999):

1. Every block-length sliding window probes the index. A matched block is an *anchor*.
2. Each anchor occurrence is extended left and right to every full window that contains it.
   Occurrences are grouped by window hash rather than compared pairwise, so the cost is linear,
   not quadratic, in the number of documents that share a passage.
3. Overlapping or adjacent duplicate windows are merged into maximal spans and removed.

Documents are partitioned into shards, and keys into buckets. Each shard packs its distinct keys into one
binary value per bucket, which costs four bytes per probe and prevents skew from frequent passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    byte_view,
    ranges_to_mask,
    find_sorted,
    from_byte_view,
    list_array,
    counts_to_offsets,
    split_batches,
    run_start_mask,
    run_sums,
)
from tillhouse.llm.columns import select_keyed_texts, text_or_empty
from tillhouse.llm.hashing import TokenizedTexts, mix64, rolling_hashes
from tillhouse.session import get_shuffle_partitions

_KEYS_SCHEMA = "bucket int, shard int, probing boolean, keys binary"
_PACKED_SCHEMA = "bucket int, shard int, keys binary"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>"

# A full window's hash key and the id of a document that contains it.
_OCCURRENCE_DTYPE = np.dtype([("key", np.uint64), ("doc_id", np.int64)])

# Per-row overhead, so that empty texts also count toward the shard size.
_ROW_BYTES = 16
# Bytes of input text per bucket, sized so that its full windows fit in task memory even if all are duplicates.
_BUCKET_BYTES = 32 << 20
# Beyond this count, block buckets grow in size rather than in number, to keep packed values large. At the
# maximum size, a bucket holds a few million 32-bit keys, for a probe false-positive rate of about 0.1%.
_MANY_BUCKETS = 4096
_LARGEST_BUCKET_BYTES = 512 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a lower id.

    Takes documents ``(doc_id, text)``, ignores other columns, and returns one row per input row:
    ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, and the removed ``spans`` as zero-based,
    half-open ranges of word positions. Each span's trailing whitespace is removed with it.

    Words are compared without normalization, using a 64-bit key within a hash bucket; whitespace is ignored.
    Windows are matched against the original input. Duplicates within a document, or between rows with the
    same id, are retained. Rows with a null id are unchanged and cause no removals from other rows. Null
    texts have zero words and stay null.

    Args:
        shard_bytes: Approximate bytes of text that a task holds at a time. Does not affect the result.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive.")
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
    )
    n_shards, n_buckets = (
        max(spark.sparkContext.defaultParallelism, ceil(total_bytes / size))
        for size in (shard_bytes, _BUCKET_BYTES)
    )
    search = _PassageSearch(
        window,
        max(min(n_buckets, _MANY_BUCKETS), ceil(total_bytes / _LARGEST_BUCKET_BYTES)),
        n_buckets,
    )

    def repartition_by_id(df: DataFrame, id_column: str) -> DataFrame:
        """Assign shards or buckets to partitions round-robin, since hash partitioning would cause skew."""
        return df.repartitionById(
            min(get_shuffle_partitions(spark), max(n_shards, n_buckets)), id_column
        )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return repartition_by_id(df, "shard").groupBy("shard")

    def shard_texts() -> GroupedData:
        """Group the texts by shard. Every call builds the same plan, so the texts are shuffled only once."""
        texts = select_keyed_texts(docs).select(
            "doc_id", "text", F.pmod("row_key", F.lit(n_shards)).cast("int")
        )
        return group_by_shard(texts.toDF("doc_id", "text", "shard"))

    keys = shard_texts().applyInArrow(
        lambda texts: search.pack_keys(texts), _KEYS_SCHEMA
    )
    anchors = (
        repartition_by_id(keys, "bucket")
        .sortWithinPartitions("bucket", "probing")
        .mapInArrow(_probe_anchors, _PACKED_SCHEMA)
    )
    with_anchors = shard_texts().cogroup(group_by_shard(anchors))
    occurrences = with_anchors.applyInArrow(
        lambda texts, hits: search.extend(texts, hits), _PACKED_SCHEMA
    )
    earliest_occurrences = (
        repartition_by_id(occurrences, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_earliest_occurrences, _PACKED_SCHEMA)
    )
    with_earliest = shard_texts().cogroup(group_by_shard(earliest_occurrences))
    return with_earliest.applyInArrow(
        lambda texts, earliest: search.cut(texts, earliest), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _PassageSearch:
    """The three passes over a shard of texts: key generation, anchor extension and duplicate removal."""

    window: int
    block_buckets: int
    window_buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def pack_keys(self, texts: pa.Table) -> pa.Table:
        """Pack the shard's block keys and probe keys by bucket, excluding self-matches from the probes."""
        blocks, windows = [], []
        for batch in split_batches(texts.to_batches()):
            words = TokenizedTexts(batch["text"])
            starts = words.window_starts(self.block)
            windows.append(
                self._addresses(rolling_hashes(words.hashes(), self.block)[starts])
            )
            blocks.append(windows[-1][words.places(starts) % self.block == 0])
        blocks = np.sort(np.concatenate(blocks))
        windows = np.sort(np.concatenate(windows))
        probes = np.delete(windows, np.searchsorted(windows, blocks))

        def pack_addresses(addresses: np.ndarray, is_probe: bool) -> pa.Table:
            addresses = addresses[run_start_mask(addresses)]
            buckets, keys = _pack(addresses >> 32, addresses.astype(np.uint32))
            shard, is_probe = (
                pa.repeat(value, len(keys)) for value in (texts["shard"][0], is_probe)
            )
            return pa.table(
                {"bucket": buckets, "shard": shard, "probing": is_probe, "keys": keys}
            )

        return pa.concat_tables(
            [pack_addresses(blocks, False), pack_addresses(probes, True)]
        )

    def extend(self, texts: pa.Table, hits: pa.Table) -> pa.Table:
        """Extend anchors to full windows and emit each window's lowest and highest document id in the shard."""
        buckets, keys = _unpack(
            hits["bucket"].to_numpy(), hits["keys"].combine_chunks(), np.uint32
        )
        anchors = np.sort(buckets << 32 | keys)
        candidates = [
            self._around(anchors, batch) for batch in split_batches(texts.to_batches())
        ]
        buckets, occurrences = map(np.concatenate, zip(*candidates))

        order = np.argsort(occurrences["key"])
        buckets, occurrences = buckets[order], occurrences[order]
        run_starts = np.flatnonzero(run_start_mask(occurrences["key"]))
        min_ids, max_ids = (
            ufunc.reduceat(occurrences["doc_id"], run_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        output_indices = np.concatenate([run_starts, run_starts[min_ids < max_ids]])
        occurrences = _make_occurrences(
            occurrences["key"][output_indices],
            np.concatenate([min_ids, max_ids[min_ids < max_ids]]),
        )
        buckets, keys = _pack(buckets[output_indices], occurrences)
        return pa.table(
            {
                "bucket": buckets,
                "shard": pa.repeat(texts["shard"][0], len(keys)),
                "keys": keys,
            }
        )

    def cut(self, texts: pa.Table, earliest: pa.Table) -> pa.Table:
        """Remove duplicate windows from the shard's texts, given the earliest occurrence of each."""
        _, occurrences = _unpack(
            earliest["shard"].to_numpy(),
            earliest["keys"].combine_chunks(),
            _OCCURRENCE_DTYPE,
        )
        order = np.argsort(occurrences["key"])
        duplicate_keys = occurrences["key"][order]
        earliest_ids = occurrences["doc_id"][order]
        results = []
        for batch in split_batches(texts.to_batches()):
            words = TokenizedTexts(batch["text"])
            doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            starts = words.window_starts(self.window)
            found, positions = find_sorted(
                duplicate_keys,
                self._window_keys(rolling_hashes(words.hashes(), self.block), starts),
            )
            starts = starts[found][
                earliest_ids[positions] < doc_ids[words.owners[starts[found]]]
            ]
            results.append(
                _remove_words(
                    batch,
                    words,
                    ranges_to_mask(starts, starts + self.window, len(words.starts)),
                )
            )
        return pa.concat_tables(results)

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each hash as a bucket id in the upper 32 bits and a key in the lower 32 bits."""
        return _assign_buckets(hashes, self.block_buckets) << 32 | (
            hashes & 0xFFFFFFFF
        ).view(np.int64)

    def _window_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each window's key from the hashes of the two block-length ranges that cover it."""
        return mix64(hashes[starts]) ^ hashes[starts + self.window - self.block]

    def _around(
        self, anchors: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and occurrence record of every full window that contains an anchor."""
        batch = batch.filter(batch["doc_id"].is_valid())
        words = TokenizedTexts(batch["text"])
        max_offset = self.window - self.block
        hashes = rolling_hashes(words.hashes(), self.block)
        hits = np.flatnonzero(find_sorted(anchors, self._addresses(hashes))[0])
        starts = words.window_starts(self.window)
        starts = starts[
            ranges_to_mask(np.maximum(hits - max_offset, 0), hits + 1, len(hashes))[
                starts
            ]
        ]
        occurrences = _make_occurrences(
            self._window_keys(hashes, starts),
            batch["doc_id"].to_numpy()[words.owners[starts]],
        )
        return (
            _assign_buckets(
                hashes[starts] + hashes[starts + max_offset], self.window_buckets
            ),
            occurrences,
        )


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _make_occurrences(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([keys.view(np.int64), doc_ids]).ravel().view(_OCCURRENCE_DTYPE)
    )


def _pack(group_ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct group ids, with each group's keys packed into one binary value."""
    order = np.argsort(group_ids, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(group_ids[order]))
    offsets = keys.itemsize * np.append(run_starts, len(keys))
    return group_ids[order[run_starts]].astype(np.int32), from_byte_view(
        keys[order].view(np.uint8), offsets, pa.binary()
    )


def _unpack(
    group_ids: np.ndarray, packed: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(packed)
    keys = data.view(dtype)
    return (
        np.repeat(group_ids.astype(np.int64), np.diff(offsets) // keys.itemsize),
        keys,
    )


def _find_earliest_occurrences(bucket: pa.Table) -> pa.Table:
    """Emit each window's earliest occurrence (lowest document id) to the shards that have a later one."""
    shards, occurrences = _unpack(
        bucket["shard"].to_numpy(), bucket["keys"].combine_chunks(), _OCCURRENCE_DTYPE
    )
    order = np.argsort(occurrences["key"])
    shards = shards[order]
    keys = occurrences["key"][order]
    doc_ids = occurrences["doc_id"][order]
    is_run_start = run_start_mask(keys)
    earliest_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    shards, packed = _pack(
        shards[earliest_ids < doc_ids],
        _make_occurrences(keys, earliest_ids)[earliest_ids < doc_ids],
    )
    return pa.table(
        {
            "bucket": pa.repeat(bucket["bucket"][0], len(shards)),
            "shard": shards,
            "keys": packed,
        }
    )


def _probe_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each shard's anchor keys. Input must be sorted by bucket, with blocks before probes."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "keys"):
            is_run_start = run_start_mask(
                batch["bucket"].to_numpy(),
                batch["probing"].to_numpy(zero_copy_only=False),
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([*np.flatnonzero(is_run_start), len(batch)])
            )

    for bucket, bucket_runs in groupby(
        iter_runs(), lambda run: run["bucket"][0].as_py()
    ):
        for matches in _find_bucket_anchors(bucket_runs):
            shards, keys = _pack(*matches)
            yield pa.record_batch(
                {"bucket": np.full_like(shards, bucket), "shard": shards, "keys": keys}
            )


def _find_bucket_anchors(
    bucket_runs: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the shards and keys of matching probes, then of matched blocks. Only blocks are kept in memory."""
    block_shards = np.empty(0, np.int64)
    blocks = np.empty(0, np.uint32)
    index, is_anchor = blocks, np.empty(0, bool)
    for is_probe, runs in groupby(bucket_runs, lambda run: run["probing"][0].as_py()):
        unpacked = (
            _unpack(run["shard"].to_numpy(), run["keys"], np.uint32) for run in runs
        )
        if is_probe:
            for shards, keys in unpacked:
                found, positions = find_sorted(index, keys)
                is_anchor[positions] = True
                yield shards[found], keys[found]
        else:
            block_shards, blocks = map(np.concatenate, zip(*unpacked))
            index, counts = np.unique(blocks, return_counts=True)
            is_anchor = counts > 1
    is_matched = is_anchor[np.searchsorted(index, blocks)]
    yield block_shards[is_matched], blocks[is_matched]


def _remove_words(
    batch: pa.RecordBatch, words: TokenizedTexts, removal_mask: np.ndarray
) -> pa.Table:
    """Remove the words flagged in ``removal_mask`` and build the batch's result rows."""
    is_boundary = np.append(run_start_mask(removal_mask, words.owners), True)
    first_words = np.flatnonzero(is_boundary[:-1] & removal_mask)
    last_words = np.flatnonzero(is_boundary[1:] & removal_mask)
    row_indices = words.owners[first_words]
    span_counts = np.bincount(row_indices, minlength=len(batch))
    spans = {
        "start": words.places(first_words).astype(np.int32),
        "end": words.places(last_words).astype(np.int32) + 1,
    }

    byte_starts = words.starts[first_words]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_words + 1],
        words.text_offsets[row_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    remaining_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    text = from_byte_view(
        remaining_bytes,
        words.text_offsets
        - counts_to_offsets(run_sums(byte_ends - byte_starts, span_counts)),
        pa.string(),
    )
    is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "text": text.take(pa.array(np.arange(len(batch)), mask=is_null)),
            "n_words": words.counts,
            "n_removed": run_sums(last_words - first_words + 1, span_counts),
            "spans": list_array(
                pa.StructArray.from_arrays(spans.values(), list(spans)), span_counts
            ),
        }
    )

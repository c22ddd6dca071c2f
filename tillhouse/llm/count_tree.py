"""Task-local Jaccard similarity self-join using an R-tree of count vectors.

Tokens are hashed into a few groups, and each set is represented by its token counts per group.
The overlap of two sets is at most the sum of the element-wise minima of their vectors. The same sum
over the upper corners of two bounding boxes bounds all pairs between them, so the join prunes box pairs
that cannot contain a match (Zhang et al., "An efficient framework for exact set similarity search using tree
structure indexes", 2017). The remaining candidate pairs are verified token by token.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    find_sorted,
    counts_to_offsets,
    positions_in_runs,
    run_sums,
)

TOKEN_GROUPS = 64
FANOUT = 4

_BOX_PAIRS_PER_BATCH = 1024
_TOKENS_PER_BATCH = 1 << 17


class _Level(NamedTuple):
    """The bounding boxes of one tree level. The children of box ``n`` start at ``FANOUT * n`` in the level below."""

    corner: np.ndarray
    least_size: np.ndarray
    first_tile: np.ndarray
    last_tile: np.ndarray
    has_resident: np.ndarray

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.corner), FANOUT)
        reducers = (np.maximum, np.minimum, np.minimum, np.maximum, np.logical_or)
        return _Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class CountTree:
    """A bulk-loaded R-tree over rows ``(tile, resident, size, tokens)``, which must be sorted by tile.

    ``tokens`` lists ``(token, weight)`` pairs, where a token represents ``weight`` shingles that always
    co-occur. Shingles unique to one set may be omitted, but still count towards ``size``. Two rows are
    compared if they share a tile and at least one is resident. They match if their Jaccard similarity
    is at least ``percent``.
    """

    def __init__(self, batch: pa.RecordBatch, percent: int) -> None:
        self._percent = percent
        self._sizes = batch["size"].to_numpy()
        self._lengths = batch["tokens"].value_lengths().to_numpy()
        self._offsets = counts_to_offsets(self._lengths)
        row_indices = np.repeat(np.arange(len(batch)), self._lengths)
        tokens, weights = (
            batch["tokens"].flatten().field(name).to_numpy()
            for name in ("token", "weight")
        )
        entries = row_indices << 32 | np.unique(tokens, return_inverse=True)[1]
        entry_order = np.argsort(entries)
        self._entries = entries[entry_order]
        self._weights = weights[entry_order]

        counts = np.bincount(
            row_indices * TOKEN_GROUPS + tokens % TOKEN_GROUPS,
            weights,
            len(batch) * TOKEN_GROUPS,
        )
        points = counts.astype(np.int32).reshape(-1, TOKEN_GROUPS)
        tiles = batch["tile"].to_numpy()
        self._order = order = _packing_order(points, tiles)
        is_resident = batch["resident"].to_numpy(zero_copy_only=False)
        self._levels = [
            _Level(points[order], self._sizes[order], tiles, tiles, is_resident[order])
        ]
        while len(self._levels[-1].corner) > 1:
            self._levels.append(self._levels[-1].parents())

    def links(
        self, cluster_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices and overlaps of matching pairs in small batches.

        Rows in the same cluster are not compared. The caller may merge clusters in place between batches,
        so a group of near-duplicates needs only a few comparisons per row.
        """
        root = np.zeros(1, np.int64)
        for left_candidates, right_candidates in self._descend(
            len(self._levels) - 1, root, root, cluster_ids
        ):
            num_batches = ceil(self._lengths[left_candidates].sum() / _TOKENS_PER_BATCH)
            for batch_index in range(num_batches):
                left = left_candidates[batch_index::num_batches]
                right = right_candidates[batch_index::num_batches]
                is_cross_cluster = cluster_ids[left] != cluster_ids[right]
                left = left[is_cross_cluster]
                right = right[is_cross_cluster]
                overlaps = self._overlaps(left, right)
                is_match = self._suffices(
                    overlaps, self._sizes[left] + self._sizes[right]
                )
                if is_match.any():
                    yield left[is_match], right[is_match], overlaps[is_match]

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, cluster_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs under the given box pairs (``left <= right``), pruning by the overlap bound."""
        boxes = self._levels[height]
        starts = np.arange(0, len(cluster_ids), FANOUT**height)
        min_cluster, max_cluster = (
            reducer.reduceat(cluster_ids[self._order], starts)
            for reducer in (np.minimum, np.maximum)
        )
        is_eligible = boxes.last_tile[left] >= boxes.first_tile[right]
        is_eligible &= boxes.has_resident[left] | boxes.has_resident[right]
        is_eligible &= (min_cluster[left] != max_cluster[right]) | (
            max_cluster[left] != min_cluster[right]
        )
        left = left[is_eligible]
        right = right[is_eligible]

        overlap_bounds = np.minimum(boxes.corner[left], boxes.corner[right]).sum(
            axis=1, dtype=np.int64
        )
        can_match = self._suffices(
            overlap_bounds, boxes.least_size[left] + boxes.least_size[right]
        )
        left, right = left[can_match], right[can_match]
        if height == 0:
            yield self._order[left], self._order[right]
            return
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        for start in range(0, len(left), _BOX_PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _BOX_PAIRS_PER_BATCH)
            left_children = FANOUT * left[batch_slice, None] + left_offsets
            right_children = FANOUT * right[batch_slice, None] + right_offsets
            is_valid = (left_children <= right_children) & (
                right_children < len(self._levels[height - 1].corner)
            )
            yield from self._descend(
                height - 1,
                left_children[is_valid],
                right_children[is_valid],
                cluster_ids,
            )

    def _suffices(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self._percent * (size_sum - overlap)

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = self._lengths[left]
        entry_indices = np.repeat(self._offsets[left], lengths) + positions_in_runs(
            lengths
        )
        is_shared, _ = find_sorted(
            self._entries,
            np.repeat(right, lengths) << 32 | self._entries[entry_indices] & 0xFFFFFFFF,
        )
        return run_sums(self._weights[entry_indices] * is_shared, lengths)


def merge_clusters(
    cluster_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Merge the clusters of each row pair in place, keeping the smallest id. Ids must be less than the row count."""
    while (cluster_ids[left] != cluster_ids[right]).any():
        parents = np.arange(len(cluster_ids))
        np.minimum.at(
            parents,
            np.maximum(cluster_ids[left], cluster_ids[right]),
            np.minimum(cluster_ids[left], cluster_ids[right]),
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
        cluster_ids[:] = parents[cluster_ids]


def _packing_order(points: np.ndarray, tiles: np.ndarray) -> np.ndarray:
    """Return the bulk-load order, sorting each box top-down along its widest dimension while preserving tile order."""
    indices = np.arange(len(points))
    order, box_size = indices, FANOUT
    while box_size < len(points):
        box_size *= FANOUT
    while box_size > FANOUT:
        sorted_points = points[order]
        box_ids = indices // box_size
        extents = np.maximum.reduceat(
            sorted_points, indices[::box_size]
        ) - np.minimum.reduceat(sorted_points, indices[::box_size])
        order = order[
            np.lexsort(
                (
                    sorted_points[indices, extents.argmax(axis=1)[box_ids]],
                    tiles,
                    box_ids,
                )
            )
        ]
        box_size //= FANOUT
    return order

"""Assign indivisible groups of rows to size-balanced shards using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the
largest spread are merged, pairing the largest shard of one with the smallest of the other, until one
remains (Karmarkar and Karp, "The differencing method of set partitioning", 1982).

The method processes large groups first, so it runs in size tiers, each holding groups within a factor
of 256 in size. A tier is hash-partitioned into cells that are processed in parallel. Each cell starts
with its share of the load imbalance from earlier tiers as an additional partial partition.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column, alias_columns
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.running import SliceBoundaries, with_running_values
from tillhouse.sources.constants import create_literal_df
from tillhouse.sources.scratch import ScratchTables, materialize

_PLACEMENT_SCHEMA = "group bigint, shard int"


def assign_shards(
    df: DataFrame,
    shards: int,
    size: ColumnOrName,
    group: ColumnOrName,
    order: ColumnOrName,
    cell_groups_per_shard: int = 1024,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same ``group`` share a shard; null is treated as its own group. The total ``size`` per
    shard is balanced by the differencing heuristic, with null and negative sizes counted as 0. Slots are
    consecutive within a shard and sorted by ``order``, nulls last; rows that tie on both ``order`` and
    ``group`` are ordered arbitrarily. With fewer groups than shards, some shards stay empty.

    Args:
        cell_groups_per_shard: Approximate number of groups per shard that one task processes at a time.
    """
    if shards < 1 or cell_groups_per_shard < 1:
        raise ValueError("shards and cell_groups_per_shard must be positive.")
    # Hash collisions are harmless: the colliding groups just share a shard.
    key_columns = alias_columns(
        group=F.xxhash64(group),
        size=F.greatest(as_column(size).cast("bigint"), F.lit(0)),
        order=order,
    )
    keyed = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"), *key_columns
    )

    tier_placements = [create_literal_df(df.sparkSession, [], _PLACEMENT_SCHEMA)]
    with ScratchTables() as scratch:
        keys_only = scratch.write(keyed.drop("row"))
        groups = keys_only.groupBy("group").agg(F.sum("size").alias("size"))
        groups = scratch.write(
            groups.withColumn("tier", F.ceil(F.length(F.hex("size")) / 2))
        )
        loads = np.zeros(shards, np.int64)
        tier_stats = groups.groupBy("tier").agg(F.count("*"), F.sum("size")).collect()
        for tier, n_groups, tier_size in sorted(tier_stats, reverse=True):
            n_cells = ceil(n_groups / (cell_groups_per_shard * shards))
            assigned = materialize(
                _assign_tier_to_shards(
                    groups.filter(F.col("tier") == tier),
                    n_cells,
                    tier_size,
                    loads - loads.min(),
                )
            )
            for shard, added_load in assigned.groupBy("shard").sum("size").collect():
                loads[shard] += added_load
            tier_placements.append(assigned.drop("size"))
        placement = union_all(tier_placements)
        boundaries = SliceBoundaries(
            lookup_join(keys_only, placement, "group"), ["shard"], ["order", "group"]
        )

    numbered = with_running_values(
        lookup_join(keyed, placement, "group"), boundaries, sums={"number": F.lit(1)}
    )
    return numbered.select("row.*", "shard", (F.col("number") - 1).alias("slot"))


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return the shard index for each size, given the shards' initial ``loads``."""
    n_shards = len(loads)

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        """Return a partial partition's negated spread and its occupied subsets as (load, id), by descending load."""
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == n_shards else 0) - subsets[0][
            0
        ], subsets

    # Subsets have integer ids, starting with the shards. A merged subset keeps the lower id.
    parent = list(range(n_shards + len(sizes)))
    heap = [
        make_heap_entry([(size, subset_id)])
        for subset_id, size in enumerate(sizes, n_shards)
    ]
    heap.append(
        make_heap_entry([(load, subset_id) for subset_id, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        n_first_unpaired = n_shards - len(second)
        n_second_unpaired = n_shards - len(first)
        subsets = first[:n_first_unpaired] + second[:n_second_unpaired]
        for (load, subset_id), (other_load, other_id) in zip(
            first[n_first_unpaired:], reversed(second[n_second_unpaired:])
        ):
            parent[max(subset_id, other_id)] = min(subset_id, other_id)
            subsets.append((load + other_load, min(subset_id, other_id)))
        heapq.heappush(heap, make_heap_entry(subsets))

    for subset_id in range(n_shards, len(parent)):
        parent[subset_id] = parent[parent[subset_id]]
    return parent[n_shards:]


def _assign_tier_to_shards(
    tier_groups: DataFrame, n_cells: int, tier_size: int, excess_loads: np.ndarray
) -> DataFrame:
    """Assign a ``shard`` to each group in a tier, compensating for the shards' existing ``excess_loads``."""

    def assign_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("group")
        sizes = cell["size"].to_pylist()
        shard_offset = cell["cell"][0].as_py()
        loads = np.rint(excess_loads * (sum(sizes) / max(tier_size, 1))).astype(
            np.int64
        )
        # Rotate the shard order per cell so that residual imbalances don't accumulate on the same shards.
        shard_ids = (
            np.array(
                partition_by_differencing(sizes, np.roll(loads, -shard_offset).tolist())
            )
            + shard_offset
        ) % len(excess_loads)
        return cell.select(["group", "size"]).append_column(
            "shard", [shard_ids.astype(np.int32)]
        )

    with_cells = tier_groups.select(
        "group", "size", F.pmod("group", F.lit(n_cells)).alias("cell")
    )
    return with_cells.groupBy("cell").applyInArrow(
        assign_cell, f"{_PLACEMENT_SCHEMA}, size bigint"
    )

"""Test sharding by the differencing method: load balance, group co-location and contiguous slots."""

import heapq
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, sort_nulls_first, create_test_df
from tests.support.tables import values
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, partition_by_differencing


def compute_shard_loads(sizes, num_shards):
    return sorted(
        np.bincount(
            partition_by_differencing(sizes, [0] * num_shards), sizes, num_shards
        )
    )


def validate_and_get_loads(rows):
    """Check ``(shard, slot, group, size)`` rows for split groups and slot gaps, then return sorted shard sizes."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    loads = defaultdict(int)
    for shard, slot, group, size in rows:
        slots_by_shard[shard].append(slot)
        shards_by_group[group].add(shard)
        loads[shard] += size or 0
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(loads.values())


def test_differencing_matches_known_results():
    assert compute_shard_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert compute_shard_loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert partition_by_differencing([5, 3], loads=[3, 8, 5]) == [0, 2]


def test_differencing_balances_better_than_greedy_assignment():
    rng, greedy_loads = random.Random(5), [0] * 8
    sizes = [rng.randint(10**5, 10**6) for _ in range(403)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(greedy_loads, greedy_loads[0] + size)
    assert np.ptp(compute_shard_loads(sizes, 8)) < np.ptp(greedy_loads) / 10


@pytest.mark.parametrize("cell_groups_per_shard", [1024, 40])
def test_hot_group_is_not_split_and_other_shards_are_balanced(
    stressed, cell_groups_per_shard
):
    rng = random.Random(5)
    rows = [
        (item_id, rng.randrange(1500), int(rng.lognormvariate(6, 1)))
        for item_id in range(2000)
    ]
    rows += [(item_id, None, 1000) for item_id in range(1000)] + [(None, 3, None)]
    items_df = create_test_df(stressed, rows, "id bigint, kind bigint, bytes bigint")
    sharded_df = assign_shards(
        items_df, 6, "bytes", "kind", "id", cell_groups_per_shard
    )
    *other_loads, hot_load = validate_and_get_loads(
        values(sharded_df, "shard", "slot", "kind", "bytes")
    )
    assert (
        hot_load == 10**6
        and len(other_loads) == 5
        and other_loads[-1] < 1.005 * other_loads[0]
    )
    assert values(sharded_df, "id", "kind", "bytes", "size") == sort_nulls_first(
        (*row, "extra") for row in rows
    )


def test_manifest_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 10**6)]
    manifest = queries.assign_production_shards(create_test_df(spark, rows))
    encoded_rows = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected = (
        (doc_id, len(content) + 8, zlib.crc32(content), "bytes", None)
        for doc_id, content in encoded_rows
    )
    assert values(manifest.drop("shard", "slot")) == sort_nulls_first(expected)
    validate_and_get_loads(values(manifest, "shard", "slot", "text_crc32", "size"))
    assert queries.assign_production_shards(create_test_df(spark, [])).isEmpty()


def test_shard_manifest_balances_all_shards(spark, small_shop):
    loads = validate_and_get_loads(
        values(
            queries.shard_manifest(spark, small_shop),
            "shard",
            "slot",
            "text_crc32",
            "size",
        )
    )
    assert len(loads) == 24 and loads[-1] < 1.002 * loads[0]

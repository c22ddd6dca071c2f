"""Test the distributed operators against brute-force references, forcing groups to be split."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import create_isolated_session
from tests.support.compare import assert_tables_equal
from tests.support.tables import values
from tillhouse.functions.times import time_literal
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import as_of_join, lookup_join, semi_join
from tillhouse.operators.latest import get_latest_rows, deduplicate_within_batches
from tillhouse.operators.linear import solve
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.running import (
    MAX_SLICE_BOUNDARIES,
    SLICE_COLUMN,
    SliceBoundaries,
    with_running_values,
    ntile_from_position,
)
from tillhouse.session import SLICE_ROWS_SETTING
from tillhouse.sources.constants import create_literal_df


@pytest.fixture
def pick():
    return random.Random(1).choice


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_match_builtin_window_functions(stressed, pick, keys):
    days, amounts = [None, 1, 2, 3], [None, -2, 5]
    rows = [
        (pick(["hot", "hot", None, f"k{n % 40}"]), pick(days), n, pick(amounts))
        for n in range(400)
    ]
    df = create_literal_df(stressed, rows, "key string, day int, id int, amount int")
    boundaries = SliceBoundaries(df, keys, ["day", "id"])
    assert len(boundaries.cut_groups) > 10

    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("day"), "id")
    running_total = F.sum(F.coalesce("amount", F.lit(0))).over(window)
    previous_amount = F.last("amount", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_running_values(
        df, boundaries, sums={"total": "amount"}, previous={"before": "amount"}
    )
    assert_tables_equal(
        result_df, df.withColumns({"total": running_total, "before": previous_amount})
    )


def test_running_values_are_exact_with_unrepresentative_boundaries(stressed):
    df = stressed.range(300).select((F.col("id") % 3).alias("key"), "id")
    boundary_source_df = stressed.range(140, 900).select(
        F.least(F.col("id") % 9, F.lit(5)).alias("key"), "id"
    )
    names_df = create_literal_df(
        stressed, [(0, "zero"), (1, "one"), (5, "five")], "key bigint, name string"
    )
    result_df = with_running_values(
        df,
        SliceBoundaries(boundary_source_df, ["key"], ["id"]),
        sums={"number": F.lit(1)},
        attributes=names_df,
    )
    assert values(result_df, "id", "number", "name") == [
        (n, n // 3 + 1, ["zero", "one", None][n % 3]) for n in range(300)
    ]


def test_skewed_key_is_split_evenly_when_timestamps_tie(spark):
    session = create_isolated_session(spark, {SLICE_ROWS_SETTING: "100"})
    key = F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    df = session.range(60_000).select(
        key, time_literal(datetime(2024, 1, 1, microsecond=7)).alias("t"), "id"
    )
    slice_sizes_df = (
        SliceBoundaries(df, ["key"], ["t", "id"])
        .assigned_to(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 12


def test_running_values_are_exact_at_max_slice_boundaries(spark):
    session = create_isolated_session(
        spark, {SLICE_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "4000"}
    )
    df = session.range(4 * MAX_SLICE_BOUNDARIES, numPartitions=2).select(
        (F.col("id") % 2).alias("key"), "id"
    )
    boundaries = SliceBoundaries(df, ["key"], ["id"])
    assert (
        MAX_SLICE_BOUNDARIES - 2 <= len(boundaries.cut_groups) <= MAX_SLICE_BOUNDARIES
    )

    session.conf.set("spark.sql.shuffle.partitions", "8")
    parity_df = session.range(2).select(
        F.col("id").alias("key"), F.col("id").alias("parity")
    )
    numbered_df = with_running_values(
        df, boundaries, sums={"number": F.lit(1)}, attributes=parity_df
    )
    assert_tables_equal(
        numbered_df.selectExpr("key", "2 * (number - 1) + parity AS id"), df
    )


@pytest.mark.parametrize("total", [1, 3, 4, 6, 7, 101])
def test_ntile_from_position_matches_builtin_ntile(spark, total):
    comparison_df = spark.range(1, total + 1).select(
        ntile_from_position("id", total, 4), F.ntile(4).over(Window.orderBy("id"))
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_get_latest_rows_breaks_ties_on_all_columns_with_nulls_greatest(spark):
    rows = [
        (1, "z", 9, 1),
        (1, "a", 1, 2),
        (2, "a", 1, 5),
        (2, "b", 0, None),
        (3, "a", 7, 1),
        (3, "a", None, 1),
    ]
    df = create_literal_df(
        spark, rows + rows, "id int, first string, second int, loaded int"
    )
    assert values(get_latest_rows(df, "id", "loaded")) == rows[1::2]
    assert values(
        get_latest_rows(df, "id", "loaded", through="first"), "id", "first"
    ) == [(1, "a"), (2, "b"), (3, "a")]


def test_batch_deduplication_reduces_duplicates_and_keeps_every_key(spark):
    df = spark.range(30_000, numPartitions=1).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), "id"
    )
    deduplicated_df = deduplicate_within_batches(df, "key")
    assert values(deduplicated_df.filter("key IS NULL"), "id") == [
        (0,),
        (10_002,),
        (20_001,),
    ]
    assert_tables_equal(deduplicated_df.dropna(), df.dropna())


def test_lookup_join_does_not_match_null_keys(spark):
    df = create_literal_df(spark, [(None,), (1,), (2,)], "key int")
    lookup_df = create_literal_df(
        spark, [(None, "nobody"), (1, "one")], "key int, name string"
    )
    assert values(lookup_join(df, lookup_df, "key")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert values(lookup_join(df, lookup_df, "key", how="left_anti")) == [(None,), (2,)]


def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    ids_df = create_isolated_session(spark, skew_join_conf).range(
        40_000, numPartitions=8
    )
    skewed_df = ids_df.select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).alias("key"), "id"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    result_df = joined_df.groupBy("key").agg(F.sum(F.col("last") - F.col("id")))
    result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_semi_join_preserves_left_side_duplicates(spark):
    left_df = spark.range(-3000, 3000).select(F.nullif("id", F.lit(0)).alias("key"))
    right_df = left_df.filter("key % 7 = 0 OR key IS NULL").select(
        F.col("key").cast("int")
    )
    assert_tables_equal(
        semi_join(left_df.union(left_df), right_df.union(right_df), "key"),
        left_df.union(left_df).filter("key % 7 = 0"),
    )


def test_as_of_join_matches_brute_force_search(stressed, pick):
    keys = [None, 1, 1, 1, 2, 3]
    times = [None, *(datetime(2024, 1, day) for day in range(1, 9))]
    rows = [(row_id, pick([*keys, 4]), pick(times)) for row_id in range(150)]
    facts = [(pick(keys), pick([None, *times[3:]]), fact_id) for fact_id in range(100)]

    def find_latest_fact(key, time):
        candidates = [
            (since, fact_id)
            for fact_key, since, fact_id in facts
            if fact_key == key and None not in (key, time, since)
        ]
        return max(
            (fact for fact in candidates if fact[0] <= time), default=(None, None)
        )

    joined_df = as_of_join(
        create_literal_df(stressed, rows, "id int, key int, time timestamp_ntz"),
        create_literal_df(stressed, facts, "key int, since timestamp_ntz, fact int"),
        "key",
        row_time="time",
        fact_time="since",
        tie_break=["fact"],
    )
    assert values(joined_df) == [(*row, *find_latest_fact(*row[1:])) for row in rows]


@pytest.mark.parametrize("session", ["spark", "stressed"])
def test_connected_components_handles_path_and_star_graphs(request, session):
    nodes = random.Random(2).sample(range(-500, 500), 160)
    chain = nodes[:100]
    star = nodes[100:158]
    pair = nodes[158:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
        (999, 999),
    ]
    nodes_by_component = defaultdict(set)
    edges_df = create_literal_df(
        request.getfixturevalue(session), edges, "a bigint, b bigint"
    )
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


@pytest.mark.parametrize("density", [0.06, 0.9])
def test_tiled_solve_matches_numpy(spark, density):
    rng, size = np.random.default_rng(4), 19
    transitions = rng.integers(1, 9, (size, size)) * (
        rng.random((size, size)) < density
    )
    matrix = np.diag(transitions.sum(axis=0) + 1) - transitions
    rhs = np.arange(size) % 5 == 0
    entries = [
        (row, column, int(value)) for (row, column), value in np.ndenumerate(matrix)
    ]
    result_df = solve(
        create_literal_df(spark, entries, "row int, column int, value int"),
        create_literal_df(spark, list(enumerate(map(int, rhs))), "row int, value int"),
        size,
        tile_size=4,
    )
    _, solution, inverse_diagonal = zip(*values(result_df))
    assert solution == pytest.approx(np.linalg.solve(matrix, rhs))
    assert inverse_diagonal == pytest.approx(np.linalg.inv(matrix).diagonal())


@pytest.mark.parametrize("min_support", [1, 3])
def test_frequent_pairs_match_brute_force_counts(spark, min_support):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 35, 20, 12, 9, 9, 6, *[1, 2, 3, 4] * 10]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    result_df = frequent_pairs(
        create_literal_df(spark, basket_items, "basket bigint, item bigint"),
        min_support,
        tile_size=4,
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in sorted(pair_counts.items())
        if count >= min_support
    ]
    assert (
        values(result_df, "item_a", "item_b", "support", "support_a", "support_b")
        == expected
    )

"""Test balanced sampling: targets, balancing constraints, inclusion probabilities and determinism."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_test_df, split_words
from tests.support.tables import values
from tillhouse.llm import queries
from tillhouse.llm.mixing import apply_mix, cyclic_weights, run_flight_phase, plan_mix

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    balancing_vars = np.column_stack(
        [np.sort(rng.lognormal(5, 1, 12))[::-1], np.ones(12)]
    )
    inclusion_probs = rng.uniform(0.1, 0.9, 12)
    updated_probs = np.array(
        [run_flight_phase(inclusion_probs, balancing_vars, rng) for _ in range(1500)]
    )
    assert np.allclose(updated_probs @ balancing_vars, inclusion_probs @ balancing_vars)
    assert ((updated_probs > 0) & (updated_probs < 1)).sum(axis=1).max() <= 2
    assert np.abs(updated_probs.mean(axis=0) - inclusion_probs).max() < 0.05


@pytest.mark.parametrize("sizes", [[7] * 1000, [0] * 1000, [10**9, *[1] * 999]])
def test_flight_phase_terminates_on_tied_and_extreme_sizes(sizes):
    updated_probs = run_flight_phase(
        np.full(1000, 0.3),
        np.column_stack([sizes, np.ones(1000)]),
        np.random.default_rng(1),
    )
    assert (
        (updated_probs > 0) & (updated_probs < 1)
    ).sum() <= 2 and updated_probs.sum() == pytest.approx(300)


def test_redistributes_budget_above_source_cap(spark):
    # Source a is capped at 200 of the 1,500 words. Two thirds of the remainder would exceed b's cap of 600.
    docs = create_test_df(
        spark, [(1, "w " * 100, "a"), (2, "w " * 300, "b"), (3, "w " * 600, None)], DOCS
    )
    plan = queries.plan_production_mix(docs)
    assert values(plan, "doc_id", "target", "taken") == [
        (1, 200, 200),
        (2, 600, 600),
        (3, 700, 600),
    ]


def test_weights_cycle_in_code_point_order_with_null_last(stressed):
    docs = create_test_df(
        stressed,
        [(1, "", source) for source in ("é", "b", None, "B", "a10", "a2", "", "b")],
        DOCS,
    )
    expected = {"": 5, "B": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}
    assert dict(values(cyclic_weights(docs, (5, 2, 1)))) == expected


@pytest.mark.parametrize("cell_documents", [20_000, 12])
def test_meets_word_and_document_targets_regardless_of_row_order(
    stressed, cell_documents
):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), rng.choice("aaabc"))
        for doc_id in range(1500)
    ]
    weights = create_test_df(stressed, [("a", 1.0), ("b", 1.0), ("c", 0.5)], WEIGHTS)
    input_dfs = (
        create_test_df(stressed, ordered_rows, DOCS)
        for ordered_rows in (rows, rows[::-1])
    )
    plan, reversed_plan = (
        plan_mix(docs, weights, cell_documents=cell_documents) for docs in input_dfs
    )
    assert values(plan) == values(reversed_plan)
    stats_df = plan.groupBy("source_size", "target").agg(
        F.sum("taken"), F.max("size"), F.sum("copies"), F.count("*")
    )
    for source_size, target, sampled_size, max_doc_size, n_copies, n_docs in values(
        stats_df
    ):
        assert abs(sampled_size - target) <= max_doc_size / 2
        assert abs(n_copies - n_docs * target / source_size) <= 2


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [(*row, source) for row in EDGE_CASE_ROWS for source in ("a", None)] + [
        (1, "", "wordless"),
        (2, "a b", "unknown"),
    ]
    docs = create_test_df(spark, rows, DOCS)
    weights = create_test_df(
        spark, [("a", 1.0), (None, 2.0), ("wordless", 1.0)], WEIGHTS
    )
    plan = plan_mix(docs, weights, budget_share=10)
    expected = [row for row in rows if row[2] in ("a", None)]
    assert Counter(values(plan, "doc_id", "size", "copies")) == Counter(
        (row[0], len(split_words(row[1])), 2 * (row in expected)) for row in rows
    )
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns and Counter(
        values(mixed_df, "doc_id", "text", "source")
    ) == Counter(2 * expected)


def test_meets_target_with_heavily_duplicated_row(spark):
    docs = create_test_df(spark, [(1, "one two", "a")] * 100, DOCS)
    plan = plan_mix(
        docs, create_test_df(spark, [("a", 1.0)], WEIGHTS), budget_share=1.25
    )
    assert Counter(values(plan, "copies")) == {(1,): 75, (2,): 25}
    assert apply_mix(docs, plan).count() == 125


def test_empty_input_returns_empty_plan(spark):
    assert queries.plan_production_mix(create_test_df(spark, [], DOCS)).isEmpty()


def test_source_mix_uses_full_budget(spark, small_shop):
    plan = queries.source_mix(spark, small_shop)
    sources = values(
        plan.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"))
        .drop("source")
    )
    assert sum(target for _, target, _ in sources) == pytest.approx(
        1.5 * sum(size for size, _, _ in sources)
    )
    assert all(
        target <= 2 * size and sampled == pytest.approx(target, rel=0.02)
        for size, target, sampled in sources
    )

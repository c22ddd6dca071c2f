"""Mix data sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent Bernoulli sampling would miss the target by several long documents. The
cube method (Deville and Tillé, "Efficient balanced sampling: the cube method", 2004) instead runs a
random walk on the inclusion probabilities, constrained to preserve the expected word and document
counts. Each step decides a document and preserves every probability in expectation. This *flight
phase* leaves at most two documents undecided, which the *landing phase* rounds.

A large source is hash-partitioned into cells that run the flight phase in parallel. Their undecided
documents are then pooled for another round.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.llm.columns import (
    broadcast_if_small,
    count_partitions,
    row_key,
    split_words,
)
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.running import SliceBoundaries, with_running_values
from tillhouse.sources.scratch import ScratchTables, materialize

# With two balancing variables, the flight phase leaves at most two documents undecided.
_MAX_UNDECIDED_UNITS = 2
_SLOW_FLIGHT_UNITS = 128
_PROBABILITY_TOLERANCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    cell_documents: int = 2048,
) -> DataFrame:
    """Compute how many copies of each document ``(doc_id, text, source)`` to include in the mix.

    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the
    source's target word count), ``taken`` (``copies`` times ``size``), ``copies``, ``source`` and ``row_key``.
    Other columns are ignored. Each source's sampled word count differs from its target by at most half of
    one document, usually a short one. The result is deterministic for a given seed, regardless of row order.

    Null texts have size 0, and null is treated as its own source. Null and duplicate ids are allowed;
    copies are distributed as evenly as possible across exact duplicate rows. Sources with no weight or
    no words are not sampled.

    Args:
        weights: Rows ``(source, weight)``. Weights are summed per source; null and negative count as 0.
        budget_share: Word budget of the mix, as a fraction of the corpus word count.
        max_epochs: Cap on each target, as a multiple of the source's size. The excess is redistributed
            to the other sources.
        cell_documents: Approximate number of a source's documents that one task balances at a time.
    """
    if budget_share < 0 or max_epochs < 0 or cell_documents <= 2 * _MAX_UNDECIDED_UNITS:
        raise ValueError(
            "budget_share and max_epochs must not be negative, and a cell needs five documents."
        )
    doc_sizes = docs.select(
        "doc_id",
        row_key(),
        *alias_columns(
            origin=F.struct("source"), size=F.size(split_words()).cast("bigint")
        ),
    )
    with ScratchTables() as scratch:
        units = scratch.write(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
        )
        sources = scratch.write(_join_source_weights(units, weights, cell_documents))
        fill_level = _solve_fill_level(sources, budget_share, max_epochs)
        target = F.least(
            F.col("weight").cast("double") * fill_level,
            F.col("source_size") * float(max_epochs),
        )
        targets = sources.select(
            "origin", "source_size", "cells", target.alias("target")
        )
        expected_copies = F.col("rows") * F.coalesce(
            F.try_divide("target", "source_size"), F.lit(0.0)
        )
        undecided = lookup_join(units, targets, "origin").withColumns(
            {"whole": F.floor(expected_copies), "chance": expected_copies % 1}
        )

        decided, max_cells = [], sources.agg(F.max("cells")).first()[0] or 1
        while max_cells:
            flight_result = materialize(
                _run_flight_per_cell(undecided, seed, len(decided))
            )
            is_decided = F.col("chance").isin(0.0, 1.0)
            decided.append(flight_result.filter(is_decided))
            next_cell_count = count_partitions(
                _MAX_UNDECIDED_UNITS * F.col("cells"), cell_documents
            )
            undecided = flight_result.filter(~is_decided).withColumn(
                "cells", next_cell_count
            )
            max_cells = (
                ceil(_MAX_UNDECIDED_UNITS * max_cells / cell_documents)
                if max_cells > 1
                else 0
            )

    unit_copies = F.col("whole") + F.col("chance").cast("bigint")
    copies = F.call_function("div", unit_copies + F.col("repeat") - 1, F.col("rows"))
    plan_columns = alias_columns(
        taken=copies * F.col("size"), copies=copies, source="origin.source"
    )
    return _repeat_rows(union_all(decided), "rows").select(
        "doc_id", "size", "source_size", "target", *plan_columns, "row_key"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document the number of times planned by ``plan_mix``, preserving all columns.

    If copies do not divide evenly among rows with the same id, text and source, one row supplies the remainder.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.xxhash64(row_key(), "source").alias("unit")
    )
    copy_counts = alias_columns(
        each=F.min("copies"), rest=F.sum("copies") % F.count("*")
    )
    units = materialize(
        plan.groupBy(F.xxhash64("row_key", "source").alias("unit")).agg(*copy_counts)
    )

    def join_positive_counts(count_column: str) -> DataFrame:
        return lookup_join(
            keyed_docs,
            broadcast_if_small(units.filter(F.col(count_column) > 0)),
            "unit",
            how="inner",
        )

    copies = _repeat_rows(join_positive_counts("each"), "each"), _repeat_rows(
        join_positive_counts("rest").dropDuplicates(["unit"]), "rest"
    )
    return union_all(copies).select("row.*")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, in code-point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_running_values(
        sources, SliceBoundaries(sources, [], ["source"]), sums={"rank": F.lit(1)}
    )
    return ranked.select(
        "source",
        F.lit(list(cycle))[((F.col("rank") - 1) % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most two are undecided, preserving ``probs @ balancing_vars``.

    ``balancing_vars`` must have two columns, the second positive, with units sorted by descending size.
    While many units are undecided, triples of adjacent units are updated in parallel (Chauvet and Tillé,
    2006). The rest are updated jointly to decide the largest first, leaving small units for the landing phase.
    """
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > _MAX_UNDECIDED_UNITS:
        if len(undecided) > _SLOW_FLIGHT_UNITS:
            groups = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
            directions = _triple_directions(balancing_vars[groups])
        else:
            groups = undecided[None]
            directions = _largest_first_direction(
                probs[undecided], balancing_vars[undecided]
            )[None]
        probs[groups] = _take_random_step(probs[groups], directions, rng)
    return probs


def landing(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Round the few undecided probabilities, minimizing the error in the first balancing total, then the second."""
    probs, undecided = probs.copy(), _undecided_indices(probs)
    roundings = product((0.0, 1.0), repeat=len(undecided))
    probs[undecided] = min(
        roundings,
        key=lambda rounded: tuple(
            np.abs((rounded - probs[undecided]) @ balancing_vars[undecided])
        ),
    )
    return probs


def _join_source_weights(
    units: DataFrame, weights: DataFrame, cell_documents: int
) -> DataFrame:
    aggregates = alias_columns(
        source_size=F.sum(F.col("size") * F.col("rows")),
        cells=count_partitions(F.count("*"), cell_documents),
    )
    # Sum as decimals so that the result does not depend on row order.
    weight = F.sum(F.greatest(F.col("weight").cast("decimal(28,12)"), F.lit(0))).alias(
        "weight"
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(weight)
    sources = (
        units.groupBy("origin").agg(*aggregates).join(source_weights, "origin", "left")
    )
    return sources.withColumn("weight", F.coalesce("weight", F.lit(0)))


def _solve_fill_level(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> float:
    """Use water-filling to find the words per unit of weight at which the capped targets exhaust the budget."""
    level, size = 0.0, F.col("source_size")
    while True:
        is_capped = size * float(max_epochs) <= F.col("weight").cast("double") * level
        sums = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_words, capped_words, uncapped_weight = (
            float(value or 0) for value in sums.first()
        )
        next_level = (
            (budget_share * total_words - max_epochs * capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _run_flight_per_cell(units: DataFrame, seed: int, iteration: int) -> DataFrame:
    """Run the flight phase in each cell, followed by the landing phase for sources with a single cell."""

    def sample_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("size", "descending"), ("draw", "ascending")])
        balancing_vars = np.column_stack([cell["size"].to_numpy(), np.ones(len(cell))])
        probs = run_flight_phase(
            cell["chance"].to_numpy(),
            balancing_vars,
            np.random.default_rng(abs(cell["draw"][0].as_py())),
        )
        if cell["cells"][0].as_py() == 1:
            probs = landing(probs, balancing_vars)
        return cell.drop_columns(["chance", "draw", "cell"]).append_column(
            "chance", [probs]
        )

    hashed_units = units.withColumn(
        "draw", F.xxhash64("row_key", F.lit(seed), F.lit(iteration))
    )
    return (
        hashed_units.withColumn("cell", F.pmod("draw", "cells"))
        .groupBy("origin", "cell")
        .applyInArrow(sample_cell, units.schema)
    )


def _repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    return df.withColumn("repeat", F.explode(F.sequence(F.lit(1), count_column)))


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _triple_directions(balancing_vars: np.ndarray) -> np.ndarray:
    """Return a direction orthogonal to both balancing variables for each triple of units."""
    directions = np.cross(balancing_vars[..., 0], balancing_vars[..., 1])
    return np.where(
        directions.any(axis=1, keepdims=True),
        directions,
        np.cross(balancing_vars[..., 1], (0, 0, 1)),
    )


def _largest_first_direction(
    probs: np.ndarray, balancing_vars: np.ndarray
) -> np.ndarray:
    """Return a direction that moves the first feasible unit, with the others compensating according to their slack."""
    slack_weights = np.sqrt(np.minimum(probs, 1 - probs))
    basis, _ = np.linalg.qr(slack_weights[:, None] * balancing_vars)
    pivot = np.argmax((basis**2).sum(axis=1) < 1 - 1e-6)
    return slack_weights * ((np.arange(len(probs)) == pivot) - basis @ basis[pivot])


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly step each row forward or backward to a face of the unit cube, preserving its expected value."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.minimum(updated, 1 - updated) < _PROBABILITY_TOLERANCE,
        updated > 0.5,
        updated,
    )

"""Distributed solver for sparse linear systems that also computes the diagonal of the matrix inverse."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import null_to_zero
from tillhouse.sources.scratch import ScratchTables, materialize


def solve(
    matrix: DataFrame, rhs: DataFrame, size: int, tile_size: int = 512
) -> DataFrame:
    """Solve the system and return a materialized table of ``solution`` and ``inverse_diagonal`` per ``row``.

    Uses block Gauss-Jordan elimination on square tiles. Only nonzero entries are stored. Step ``p`` updates
    tile ``(i, j)`` only if tiles ``(i, p)`` and ``(p, j)`` are both nonzero, and each task holds four tiles.
    Completed off-diagonal tiles are never needed again, so the dense inverse is never formed.

    Args:
        matrix: Entries ``(row, column, value)``, indexed from 0 to ``size - 1``. No rows are swapped,
            so it should be diagonally dominant. Unknowns that do not depend on any nonzero
            right-hand side entry are then exactly 0.
        rhs: Right-hand side entries ``(row, value)``.
    """
    tile_count = ceil(size / tile_size)
    rhs_column = tile_count * tile_size
    row = F.col("row")
    column = F.col("column")
    value = F.col("value")
    augmented = matrix.unionByName(rhs.withColumn("column", F.lit(rhs_column))).filter(
        value != 0
    )
    with ScratchTables() as scratch:
        entries = scratch.write(
            augmented.select(
                row.cast("bigint"), column.cast("bigint"), value.cast("double")
            )
        )
        for pivot in range(tile_count):
            entries, previous_entries = (
                scratch.write(_eliminate_pivot_tile(entries, pivot, tile_size)),
                entries,
            )
            scratch.release(previous_entries)
        result_columns = alias_columns(
            solution=null_to_zero(F.max(F.when(column == rhs_column, value))),
            inverse_diagonal=F.max(F.when(column == row, value)),
        )
        return materialize(entries.groupBy(row).agg(*result_columns))


def _eliminate_pivot_tile(entries: DataFrame, pivot: int, tile_size: int) -> DataFrame:
    """Run the elimination step for one pivot tile and return the updated entries."""

    def invert(block: np.ndarray) -> np.ndarray:
        if (half := len(block) // 2) == 0:
            return 1 / block
        top_left_inv = invert(block[:half, :half])
        upper = top_left_inv @ block[:half, half:]
        lower = block[half:, :half] @ top_left_inv
        schur_inv = invert(block[half:, half:] - lower @ block[:half, half:])
        return np.block(
            [
                [top_left_inv + upper @ schur_inv @ lower, -upper @ schur_inv],
                [-schur_inv @ lower, schur_inv],
            ]
        )

    def update_tile(tile_key: tuple[pa.Scalar, ...], inputs: pa.Table) -> pa.Table:
        target_row, target_column = (index.as_py() for index in tile_key)
        rows, columns, values = (
            inputs[name].to_numpy() for name in ("row", "column", "value")
        )

        def build_tile(tile_row: int, tile_column: int) -> np.ndarray:
            """Build a dense tile, padding diagonal tiles with the identity beyond the matrix bounds."""
            dense = np.eye(tile_size) * (tile_row == tile_column)
            mask = (rows // tile_size == tile_row) & (
                columns // tile_size == tile_column
            )
            dense[rows[mask] % tile_size, columns[mask] % tile_size] = values[mask]
            return dense

        result = invert(build_tile(pivot, pivot))
        result = (
            result
            if target_column == pivot
            else result @ build_tile(pivot, target_column)
        )
        result = (
            result if target_row == pivot else -build_tile(target_row, pivot) @ result
        )
        result = (
            result
            if pivot in (target_row, target_column)
            else result + build_tile(target_row, target_column)
        )
        row, column = np.nonzero(
            result
            * np.isin(target_row * tile_size + np.arange(tile_size), rows)[:, None]
        )
        coordinates = {
            "row": target_row * tile_size + row,
            "column": target_column * tile_size + column,
        }
        return pa.table(coordinates | {"value": result[row, column]})

    def explode_targets(index: Column, affected_indices: Sequence[int]) -> Column:
        return F.explode(
            F.when(index == pivot, F.lit(np.array(affected_indices))).otherwise(
                F.array(index)
            )
        )

    tile_i, tile_j = (F.floor(F.col(name) / tile_size) for name in ("row", "column"))
    index_sets = (
        F.collect_set(F.when(other == pivot, index))
        for index, other in ((tile_i, tile_j), (tile_j, tile_i))
    )
    affected_rows, affected_columns = entries.agg(*index_sets).first()
    is_affected = tile_i.isin(affected_rows) & tile_j.isin(affected_columns)
    inputs = entries.filter(is_affected).withColumn(
        "down", explode_targets(tile_i, affected_rows)
    )
    inputs = inputs.withColumn("across", explode_targets(tile_j, affected_columns))

    def is_needed(tile_row: Column, tile_column: Column) -> Column:
        return (tile_row == tile_column) | (F.greatest(tile_row, tile_column) > pivot)

    targets = inputs.filter(is_needed(F.col("down"), F.col("across"))).groupBy(
        "down", "across"
    )
    return targets.applyInArrow(
        update_tile, "row bigint, column bigint, value double"
    ).unionByName(entries.filter(~is_affected))

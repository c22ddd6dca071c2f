"""Skew-resistant running sums and previous values over ordered groups of any size.

A window function processes all rows of a group in one task. This module samples the rows to detect
large groups and picks range boundaries that split them into contiguous slices. The window runs
per slice, and the values accumulated by the preceding slices are then carried forward. Sampling
affects only load balancing: results are exact for any boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.functions import ColumnOrName, as_column, alias_columns
from tillhouse.functions.labels import holds
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from tillhouse.operators.latest import sort_key
from tillhouse.session import get_shuffle_partitions, get_max_slice_rows
from tillhouse.sources.constants import create_literal_df
from tillhouse.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# Limits how much is collected and broadcast. Past this limit, slices grow in size rather than in number.
MAX_SLICE_BOUNDARIES = 8191

# A slice need not be smaller than an average shuffle partition divided by this factor.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


class SliceBoundaries:
    """Range boundaries that split large groups of ``keys``, sorted by ``order`` ascending with nulls last.

    Args:
        reference_df: The input, or any DataFrame with similar key and sort values, such as the input
            before deduplication. It is counted and sampled eagerly, so it should be cheap to scan.
        keys: The grouping columns; null is a valid key. Without keys the whole DataFrame is one group.
        order: The sort columns within a group. Tied rows are ordered arbitrarily and share a slice.

    Attributes:
        guide_rows: The row count of ``reference_df``.
        cut_groups: The group hash of each boundary, in boundary order. Empty if no group is split.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        self.guide_rows = reference_df.count()
        self._group = F.xxhash64(F.lit(0), *keys)

        spark = reference_df.sparkSession
        max_slices = min(
            _SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICE_BOUNDARIES
        )
        rows_per_slice = max(
            get_max_slice_rows(spark), ceil(self.guide_rows / max_slices)
        )
        boundaries = (
            self._sample_cuts(reference_df, rows_per_slice)
            if self.guide_rows > rows_per_slice
            else []
        )
        self.cut_groups = [boundary.group for boundary in boundaries]
        self._cut_points = [boundary.json for boundary in boundaries]

    def in_cut_group(self) -> Column:
        """Return a predicate for rows whose group is split into multiple slices."""
        return self._group.isin(sorted(set(self.cut_groups)))

    def computed_once(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if any group is split, as ``with_running_values`` then reads it twice."""
        return materialize(df) if self.cut_groups else df

    def assigned_to(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: 0 for an unsplit group, otherwise the number of boundaries at or before the row.

        This is a binary search with one projection per step, each containing only the boundaries that
        step can probe. A higher-order function would be interpreted, and many times slower.
        """
        range_key = F.col("_point")
        slice_id = F.col(SLICE_COLUMN)
        df = df.withColumns(
            {
                "_point": F.when(self.in_cut_group(), self._point()),
                SLICE_COLUMN: F.lit(0),
            }
        )
        array_type = ArrayType(df.schema["_point"].dataType)
        for bit in reversed(range(len(self._cut_points).bit_length())):
            # The optimizer constant-folds the JSON string into an array literal.
            boundaries_json = (
                "[" + ",".join(self._cut_points[2**bit - 1 :: 2 ** (bit + 1)]) + "]"
            )
            boundary = F.get(
                F.from_json(
                    F.lit(boundaries_json), array_type, MICROSECOND_TIMESTAMP_OPTIONS
                ),
                slice_id,
            )
            df = df.withColumn(
                SLICE_COLUMN, 2 * slice_id + holds(range_key >= boundary).cast("int")
            )
        return df.drop("_point")

    def copied_to_slices(self, df: DataFrame) -> DataFrame:
        """Replicate each group's row across all slices of that group. Expects one row per group."""
        group_slices = {
            (group, index + offset)
            for index, group in enumerate(self.cut_groups)
            for offset in (0, 1)
        }
        slice_ids_df = create_literal_df(
            df.sparkSession, sorted(group_slices), f"_group bigint, {SLICE_COLUMN} int"
        )
        replicated_df = df.join(
            F.broadcast(slice_ids_df), self._group == F.col("_group"), "left"
        )
        return replicated_df.withColumn(SLICE_COLUMN, null_to_zero(SLICE_COLUMN)).drop(
            "_group"
        )

    def _point(self) -> Column:
        """Build a row's range key: its group hash, then its sort key within the group."""
        return F.struct(*alias_columns(group=self._group, place=sort_key(*self.order)))

    def _sample_cuts(self, reference_df: DataFrame, rows_per_slice: int) -> list[Row]:
        """Return sampled boundaries in sorted order, each with its ``group`` hash and its range key as ``json``."""
        step = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = reference_df.sample(step / rows_per_slice, seed=0).select(
            self._point().alias("point")
        )
        row_number = F.row_number().over(
            Window.partitionBy("point.group").orderBy("point.place")
        )
        boundaries_df = sample_df.withColumn("number", row_number).filter(
            F.col("number") % step == 0
        )
        boundaries = (
            boundaries_df.orderBy("point")
            .select(
                "point.group",
                F.to_json("point", MICROSECOND_TIMESTAMP_OPTIONS).alias("json"),
            )
            .collect()
        )
        # The slice size keeps the expected boundary count within the limit. Downsample evenly if it is exceeded.
        num_boundaries = min(len(boundaries), MAX_SLICE_BOUNDARIES)
        return [
            boundaries[index * len(boundaries) // num_boundaries]
            for index in range(num_boundaries)
        ]


def with_running_values(
    df: DataFrame,
    boundaries: SliceBoundaries,
    *,
    sums: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add running values, using the grouping keys and sort order of ``boundaries``.

    Args:
        sums: New columns with the cumulative sum of a value, including the current row; null counts as 0.
        previous: New columns with the last non-null value among the preceding rows.
        attributes: A DataFrame with at most one row per group, whose columns are added. The slice is
            part of the join key, which salts large groups and avoids shuffling the input a second time.
    """
    sums = {name: null_to_zero(value) for name, value in (sums or {}).items()}
    previous = previous or {}
    if not boundaries.cut_groups:
        result_df = _apply_windows(
            df, boundaries.keys, boundaries.order, sums, previous
        )
        return (
            result_df
            if attributes is None
            else result_df.join(attributes, boundaries.keys, "left")
        )

    sliced_df = boundaries.assigned_to(df)
    slice_keys = [*boundaries.keys, SLICE_COLUMN]
    result_df = _apply_windows(sliced_df, slice_keys, boundaries.order, sums, previous)
    if attributes is not None:
        result_df = result_df.join(
            boundaries.copied_to_slices(attributes), slice_keys, "left"
        )

    offsets_df = _compute_slice_offsets(sliced_df, boundaries, sums, previous)
    totals = {
        name: (F.col(name) + null_to_zero(f"_carried_{name}")).cast(
            result_df.schema[name].dataType
        )
        for name in sums
    }
    previous_values = {name: F.coalesce(name, f"_carried_{name}") for name in previous}
    joined_df = result_df.join(
        F.broadcast(offsets_df), F.struct(*slice_keys) == F.col("_into"), "left"
    )
    return joined_df.withColumns(totals | previous_values).drop(
        SLICE_COLUMN, *offsets_df.columns
    )


def ntile_from_position(
    position: ColumnOrName, total_rows: Column | int, num_buckets: int
) -> Column:
    """Compute ``ntile`` from a 1-based ``position`` among ``total_rows``: near-equal buckets, larger ones first."""
    bucket_size = F.call_function("div", F.lit(total_rows), F.lit(num_buckets))
    remainder = F.lit(total_rows) % num_buckets
    upper_bounds = [
        bucket_size * bucket + F.least(F.lit(bucket), remainder)
        for bucket in range(1, num_buckets)
    ]
    return sum(
        ((as_column(position) > bound).cast("int") for bound in upper_bounds), F.lit(1)
    )


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    previous: Mapping[str, ColumnOrName],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: F.sum(value).over(cumulative_window) for name, value in sums.items()
    }
    previous_values = {
        name: F.last(value, ignorenulls=True).over(preceding_window)
        for name, value in previous.items()
    }
    return df.withColumns(totals | previous_values)


def _compute_slice_offsets(
    sliced_df: DataFrame,
    boundaries: SliceBoundaries,
    sums: Mapping[str, Column],
    previous: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Compute the values carried forward into each slice of a split group: at most two rows per boundary."""
    order_key = sort_key(*boundaries.order)
    totals = [F.sum(value).alias(name) for name, value in sums.items()]
    last_values = [
        F.max_by(value, F.when(F.isnotnull(value), order_key)).alias(name)
        for name, value in previous.items()
    ]
    per_slice_df = (
        sliced_df.filter(boundaries.in_cut_group())
        .groupBy(*boundaries.keys, SLICE_COLUMN)
        .agg(*totals, *last_values)
    )

    preceding_window = (
        Window.partitionBy(*boundaries.keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_slice_df.select(
        F.struct(*boundaries.keys, SLICE_COLUMN).alias("_into"),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in sums
        ),
        *(
            F.last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(f"_carried_{name}")
            for name in previous
        ),
    )

"""Deduplication operators for selecting the latest version of each record."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column


def sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct that sorts lexicographically by ``columns``, with nulls last.

    Columns passed by name become fields of that name, so their values can be read from ``max(sort_key(...))``.
    """
    fields = []
    for index, column in enumerate(columns):
        name = column if isinstance(column, str) else f"_value_{index}"
        fields += [
            F.isnull(column).alias(f"_null_{index}"),
            as_column(column).alias(name),
        ]
    return F.struct(*fields)


def recency_order(df: DataFrame, key: str, arrival_column: str) -> list[str]:
    """Return the sort columns for finding the latest row: arrival time, then other non-key columns as tie-breakers."""
    return [
        arrival_column,
        *(name for name in df.columns if name not in (key, arrival_column)),
    ]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_column``.

    Spark applies a small rank limit both before and after the shuffle, so each task shuffles at
    most ``n`` rows per key, regardless of its input size.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= n)


def get_latest_rows(
    df: DataFrame, key: str, arrival_column: str, through: str | None = None
) -> DataFrame:
    """Return the latest row per key according to ``recency_order``, treating null as the highest value.

    Sorting on all columns makes the result deterministic but prevents column pruning. Callers that
    use no columns after ``through`` can pass it to end the sort key there. Later columns cannot
    affect the selected row's earlier columns, and are then neither read nor shuffled.
    """
    recency_columns = recency_order(df, key, arrival_column)
    sort_columns = (
        recency_columns[: recency_columns.index(through) + 1]
        if through
        else recency_columns
    )
    return top_n_per_key(
        df, [key], [F.desc_nulls_first(name) for name in sort_columns], 1, "_rank"
    ).drop("_rank")


def deduplicate_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Keep only the first row per key in each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side combine. This acts as one, so the task handling a
    hot key receives only one in every few thousand duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)

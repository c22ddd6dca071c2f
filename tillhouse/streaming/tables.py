"""Streaming sink tables, partitioned by time so that a micro-batch rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import period_number
from tillhouse.operators.joins import union_all
from tillhouse.session import get_partition_hours
from tillhouse.sources.scratch import staged
from tillhouse.sources.table import Table, get_partition_value

# The partition column name encodes the period length in hours, so an existing table keeps its original granularity.
_PERIOD_PREFIX = "_period_"
_NULL_PERIOD = -1


class TimePartitionedTable(Table):
    """A table partitioned into fixed-length periods by ``timed_by``, a SQL date or timestamp expression."""

    def __init__(self, spark: SparkSession, path: str, timed_by: str) -> None:
        super().__init__(spark, path, sort_by=[F.expr(timed_by)])
        partition_columns = (
            name for name in self.head().schema.names if name.startswith(_PERIOD_PREFIX)
        )
        self.partition_by = next(
            partition_columns, f"{_PERIOD_PREFIX}{get_partition_hours(spark)}"
        )
        self.timed_by = F.expr(timed_by)

    def period_of(self, time_col: Column) -> Column:
        """Return the partition value for a date or timestamp. Nulls map to a dedicated partition."""
        period_seconds = 3600 * int(self.partition_by.removeprefix(_PERIOD_PREFIX))
        return F.coalesce(
            period_number(time_col.cast("timestamp_ntz"), period_seconds),
            F.lit(_NULL_PERIOD),
        )

    def periods_in(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for the rows in ``df``."""
        return df.agg(F.collect_set(self.period_of(self.timed_by))).first()[0]

    def stored_periods(self) -> set[int]:
        """Return the values of the table's non-empty partitions."""
        return {int(get_partition_value(folder)) for folder in self.head().folders}

    def read(self) -> DataFrame:
        return super().read().drop(self.partition_by)

    def read_partitions(self, values: Iterable[int]) -> DataFrame:
        return super().read_partitions(values).drop(self.partition_by)

    def replace_partitions(
        self, values: Iterable[int], df: DataFrame, position: int | None = None
    ) -> None:
        super().replace_partitions(
            values,
            df.withColumn(self.partition_by, self.period_of(self.timed_by)),
            position,
        )


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether this micro-batch is already committed. The table's position must be a batch ID."""
    last_batch_id = table.head().position
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"The table is at batch {last_batch_id}, but its checkpoint only at {batch_id}."
        )
    return last_batch_id == batch_id


def update_totals(
    table: TimePartitionedTable,
    batch_id: int,
    group_columns: Sequence[str],
    added_df: DataFrame,
    retracted_df: DataFrame | None = None,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Incrementally apply a micro-batch's additions and retractions to the stored totals.

    Both DataFrames contain ``group_columns`` and measure columns. The first measure must be a record
    count; groups with no remaining records are deleted. ``finalize`` computes any columns derived
    from the totals.
    """
    measures = [field for field in added_df.schema if field.name not in group_columns]

    def sum_by_group(*dfs: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
        return union_all(dfs).groupBy(*group_columns).agg(*sum_exprs)

    change_dfs = [added_df]
    if retracted_df is not None:
        change_dfs.append(
            retracted_df.withColumns(
                {field.name: -F.col(field.name) for field in measures}
            )
        )
    with staged(table.spark, sum_by_group(*change_dfs)) as deltas_df:
        if not is_batch_applied(table, batch_id):
            periods = table.periods_in(deltas_df)
            totals_df = (
                sum_by_group(deltas_df, table.read_partitions(periods))
                if table.exists()
                else deltas_df
            )
            table.replace_partitions(
                periods,
                finalize(totals_df.filter(F.col(measures[0].name) > 0)),
                batch_id,
            )

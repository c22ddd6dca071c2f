"""Skew-resistant join operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.operators.running import SliceBoundaries, with_running_values
from tillhouse.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key. Null keys never match.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise
    splits skewed partitions. Splitting applies only when both sides are shuffled for this join alone,
    which is not the case when an aggregation on the join key directly precedes or follows the join.
    Spark partitions a null-safe comparison differently from the plain key, so using one here gives
    the join dedicated shuffles.

    ``where`` is an additional join condition.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = lookup_df.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return df.join(
        lookup_df, condition if where is None else condition & where, how
    ).drop(*aliases.values())


def filter_by_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max key range of ``keys_df``, which is evaluated eagerly.

    The result is a superset of the matching rows. The predicate is pushed down to the scan and
    skips most of the data if keys increase over time.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_key, max_key))


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows of ``df`` whose key is in the materialized ``keys_df``, scanning only that key range."""
    return lookup_join(
        filter_by_key_range(df, keys_df, key), keys_df.select(key), key, how="left_semi"
    )


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    key: str,
    row_time: str,
    fact_time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Left join each row to the latest fact with the same key at or before the row's timestamp.

    Timestamp ties are resolved by the highest ``tie_break`` values. Null keys and timestamps never
    match. Rows and facts are unioned into one sorted timeline instead of joined pairwise, so the
    work is linear in the row count even if all rows share a key.
    """
    fact_columns = [name for name in facts.columns if name != key]
    fact_entries = facts.dropna(subset=[key, fact_time]).select(
        key,
        *alias_columns(
            _time=fact_time, _is_row=F.lit(False), _fact=F.struct(*fact_columns)
        ),
    )
    # The hash distinguishes rows with the same key and timestamp, so they can be split across slices.
    row_entries = df.select(
        key,
        *alias_columns(
            _time=row_time, _is_row=F.lit(True), _row=F.struct("*"), _hash=F.hash("*")
        ),
    )
    timeline = materialize(union_all([fact_entries, row_entries]))
    order_by = [
        "_time",
        "_is_row",
        *(F.col("_fact")[name] for name in tie_break),
        "_hash",
    ]
    matched = with_running_values(
        timeline,
        SliceBoundaries(timeline, [key], order_by),
        previous={"_match": "_fact"},
    ).filter("_is_row")
    return matched.withColumn(
        "_match", F.when(F.isnotnull("_time"), F.col("_match"))
    ).select("_row.*", "_match.*")

"""SCD Type 2 operators that convert repeated observations of a record into versions with validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_changed_rows(
    observations: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep each key's first row and any row where a tracked column differs from the previous row.

    The comparison is null-safe. The input must have at most one row per key and timestamp, which
    bounds each window partition by the number of snapshots.
    """
    state = F.struct(*tracked_columns)
    has_changed = ~state.eqNullSafe(
        F.lag(state).over(Window.partitionBy(key).orderBy(time_column))
    )
    return (
        observations.withColumn("_changed", has_changed)
        .filter("_changed")
        .drop("_changed")
    )


def build_scd2_versions(
    observations: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions, setting each ``valid_to`` to the next version's ``valid_from``."""
    versions = filter_changed_rows(observations, key, "valid_from", tracked_columns)
    return versions.withColumn(
        "valid_to",
        F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")),
    )

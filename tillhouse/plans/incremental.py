"""Incremental loads: merge a model's recent rows into a table instead of rebuilding it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label, holds
from tillhouse.functions.numbers import to_money, null_to_zero
from tillhouse.sources.table import Table, column_types

# Fact columns compared by the drift report, mapped to their names in the report.
DRIFT_COLUMNS = {
    "order_date": "order_date",
    "order_status": "order_status",
    "net_revenue": "net_revenue",
    "customer_order_number": "order_number",
}


def merge_recent(
    table: Table,
    get_rows_after: Callable[[date | None], DataFrame],
    merge_key: str,
    date_column: str,
    lookback_days: int = 0,
) -> DataFrame:
    """Merge a model's recent rows into a table, and return the table's contents.

    The first run does a full load of ``get_rows_after(None)``. On later runs, the cutoff is the table's
    latest date minus ``lookback_days``, and the model must return at least the rows dated after it.
    Those rows replace all stored rows after the cutoff, and any older stored row with the same key.
    All other rows are unchanged, and a table with no non-null dates receives no rows.

    The table's schema evolves with the model. An added column is null in retained rows and needs no
    rewrite; dropping a column or changing its type rewrites them to purge the old values. Otherwise
    only folders containing outdated rows are rewritten. All changes are applied in a single commit.
    """
    if lookback_days < 0:
        raise ValueError(f"lookback_days must not be negative, got {lookback_days}")
    head = table.head()
    if head.number == 0:
        return table.replace(get_rows_after(None))

    cutoff_date = (
        table.read().agg(F.date_sub(F.max(date_column), lookback_days)).first()[0]
        or date.max
    )
    source_df = get_rows_after(cutoff_date)
    is_recent = F.col(date_column) > cutoff_date
    staged_folders = table.stage(source_df.filter(is_recent))
    staged_keys_df = table.scan(staged_folders, source_df.schema).select(
        merge_key, F.lit(True).alias("_replaced")
    )
    is_outdated = holds(is_recent | F.col("_replaced"))

    def find_outdated_rows(df: DataFrame) -> DataFrame:
        """Return rows to replace or delete. The staged key range is pushed down so the scan can skip old files."""
        is_candidate = is_recent | F.col(merge_key).between(
            *staged_keys_df.agg(F.min(merge_key), F.max(merge_key)).first()
        )
        return (
            df.filter(is_candidate)
            .join(staged_keys_df, merge_key, "left")
            .filter(is_outdated)
        )

    if column_types(head.schema).items() <= column_types(source_df.schema).items():
        affected_folders = table.folders_holding(head, find_outdated_rows)
    else:
        affected_folders = head.folders
    if affected_folders:
        retained_df = (
            table.scan(affected_folders, head.schema)
            .join(staged_keys_df, merge_key, "left")
            .filter(~is_outdated)
        )
        staged_folders += table.stage(conform_to_schema(retained_df, source_df.schema))
    table.commit(
        head,
        sorted(set(head.folders) - set(affected_folders)) + staged_folders,
        source_df.schema,
    )
    return table.read()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema exactly, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def detect_fact_drift(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the orders that differ between an incrementally loaded fact table and a full rebuild.

    An order is ``missing`` from the stored table, ``obsolete`` in it, or ``stale`` in one of the
    ``DRIFT_COLUMNS``. The revenue gaps sum to the total revenue difference between the two tables.
    """
    state = F.struct(*DRIFT_COLUMNS)
    joined_df = stored_df.select("order_id", state.alias("stored")).join(
        rebuilt_df.select("order_id", state.alias("fresh")), "order_id", "full"
    )
    report_columns = alias_columns(
        drift=first_matching_label(
            {"missing": F.isnull("stored"), "obsolete": F.isnull("fresh")}, "stale"
        ),
        **{
            f"{side}_{label}": f"{side}.{column}"
            for column, label in DRIFT_COLUMNS.items()
            for side in ("stored", "fresh")
        },
        revenue_gap=to_money(
            null_to_zero("fresh.net_revenue") - null_to_zero("stored.net_revenue")
        ),
    )
    return joined_df.filter(~F.col("stored").eqNullSafe(F.col("fresh"))).select(
        "order_id", *report_columns
    )

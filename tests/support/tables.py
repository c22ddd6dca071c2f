"""Build raw tables and DataFrames from inline test rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.landing import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def create_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Create an Arrow table with a raw table's schema, filling omitted columns with nulls."""
    columns = (column.split() for column in re.split(r",\s", SCHEMAS[table]))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), f"{table} lacks a column that a row names"
    return pa.Table.from_pylist(list(rows), schema)


def create_raw_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with a raw table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table, rows), StructType.fromDDL(SCHEMAS[table])
    )


def write_landing_file(
    landing_dir: Path | str, table: str, rows: Sequence[dict]
) -> None:
    """Append a Parquet part file to a raw table."""
    table_dir = Path(landing_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_landing_zone(landing_dir: Path | str, **tables: Sequence[dict]) -> str:
    """Write a landing zone with the given rows and all other tables empty, and return its path."""
    for table in SCHEMAS:
        write_landing_file(landing_dir, table, tables.pop(table, []))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(landing_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

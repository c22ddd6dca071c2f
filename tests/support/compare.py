"""Compare Spark results with each other and with reference SQL run in DuckDB."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import plain_sql
from tillhouse.sources.landing import SCHEMAS


def run_sql(sql: str, landing_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``landing_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(landing_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def run_reference_sql(name: str, landing_dir: str) -> pa.Table:
    """Run the library's reference SQL for the named query."""
    return run_sql(plain_sql.statement(name), landing_dir)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_counts = _count_row_occurrences(actual)
    expected_counts = _count_row_occurrences(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected and {missing.total()} missing of {expected_counts.total()} rows {actual.column_names}\n"
        f"unexpected: {sorted(unexpected, key=repr)[:3]}\nmissing:    {sorted(missing, key=repr)[:3]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]


def _count_row_occurrences(table: pa.Table) -> Counter:
    columns = (
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    )
    return Counter(zip(*columns))


def _normalize_value(column: str, value: object) -> object:
    """Round floats to 12 significant digits and canonicalize event properties JSON for comparison."""
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if column == "properties" and value is not None:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value

"""Test corpus queries that have a SQL equivalent against their reference SQL in DuckDB."""

from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_tables_equal
from tillhouse.llm import queries

TEXT_COLUMNS = {"documents": "text", "benchmark": "text", "pages": "html"}
REFERENCE_SQL_FILES = {
    path.name.removesuffix(".sql"): path
    for path in (files("tillhouse.llm") / "sql").iterdir()
}


@pytest.fixture(scope="module")
def corpus(small_shop, tmp_path_factory):
    """The sample tables, with some texts replaced by nulls, empty strings and duplicates."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, column in TEXT_COLUMNS.items():
        table = pq.read_table(f"{small_shop}/{name}.parquet")
        texts = table[column].to_pylist()
        texts[:12] = [None, "", *2 * texts[12:17]]
        pq.write_table(
            table.drop_columns(column).append_column(column, [texts]),
            data_dir / f"{name}.parquet",
        )
    return data_dir


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL_FILES))
def test_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in TEXT_COLUMNS:
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(REFERENCE_SQL_FILES[name].read_text()))
    assert_tables_equal(getattr(queries, name)(spark, str(corpus)), expected)

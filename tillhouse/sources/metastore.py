"""Register tables as permanent views that any Spark session sharing the metastore can query."""

from __future__ import annotations

from tillhouse.sources.files import Folder
from tillhouse.sources.table import Table, column_types


def register(table: Table, schema_name: str, view_name: str) -> None:
    """Atomically create or replace the permanent view ``schema_name.view_name`` over the table's latest commit."""
    spark = table.spark
    head = table.head()
    table_schema = table.read().schema
    data_path = Folder(spark, table.data_path).absolute_path()

    def resolve_source(merge_schema: bool) -> tuple[str, list[str]]:
        glob = f"{data_path}/{{{','.join(head.folders)}}}"
        options = f"'basePath' = {_quote_literal(data_path)}, 'mergeSchema' = '{merge_schema}'"
        source = (
            f"parquet.{_quote_identifier(glob)} WITH ({options})"
            if head.folders
            else "(SELECT 0 AS _none WHERE false)"
        )
        return source, spark.sql(f"SELECT * FROM {source}").columns

    # Schema merging reads every file footer, so only enable it when older files are missing a column.
    source, source_columns = resolve_source(merge_schema=False)
    if not set(table_schema.names) <= set(source_columns):
        source, source_columns = resolve_source(merge_schema=True)
    select_list = ", ".join(
        f"CAST({_quote_identifier(column) if column in source_columns else 'NULL'} AS {data_type}) AS {_quote_identifier(column)}"
        for column, data_type in column_types(table_schema).items()
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema_name)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(schema_name)}.{_quote_identifier(view_name)} AS SELECT {select_list} FROM {source}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

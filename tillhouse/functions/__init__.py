"""Column functions composed from Spark built-ins, so they run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias columns by keyword, for ``select`` and ``agg``: ``alias_columns(total=F.sum("x"))``."""
    return [as_column(column).alias(name) for name, column in columns.items()]

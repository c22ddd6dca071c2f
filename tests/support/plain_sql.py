"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

Each ``sql/<name>.sql`` defines one query as simply as possible, ignoring scalability, and may
reference other queries by name. ``${name}`` inlines a query, so that the including file's
CTEs override that query's inputs of the same name.

DuckDB uses floating-point division, so the files first cast a quotient to ten decimal places to
restore exact rounding ties, and only then to the scale of the result.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

import tillhouse


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file in the library, keyed by query name."""
    files = Path(tillhouse.__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def statement(name: str, given: Collection[str] = ()) -> str:
    """Build a self-contained query that reads only raw tables and the relations in ``given``."""
    dependencies: dict[str, str] = {}

    def expand_query(query_name: str) -> str:
        sql = definitions()[query_name]
        local_ctes = re.findall(r"(\w+) AS \(", sql)
        for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if source in definitions() and source not in (
                *given,
                *local_ctes,
                *dependencies,
            ):
                dependencies[source] = expand_query(source)
        return re.sub(r"\$\{(\w+)}", lambda match: statement(match[1], local_ctes), sql)

    body = expand_query(name)
    dependency_ctes = ",\n".join(
        f"{source} AS (\n{sql})" for source, sql in dependencies.items()
    )
    return f"WITH {dependency_ctes}\nSELECT * FROM (\n{body})" if dependencies else body

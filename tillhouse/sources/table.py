"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data is written. Instead, each write
goes to a new folder under ``data/`` and becomes visible only when a numbered commit file under
``commits/`` references it. A failed job therefore leaves the table unchanged, and concurrent readers
are unaffected. Each table supports a single writer at a time, and its files are never deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder

# Placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Commit number 0 represents the table before its first write.

    ``position`` is the writer's input offset, such as a micro-batch id. It is committed
    atomically with the data, so a retry can skip input that was already processed.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = ()
    position: int | None = None


class Table:
    """A Parquet table backed by a commit log.

    Args:
        partition_by: Column to partition by, enabling partition pruning.
        sort_by: Columns to sort by within each file of a partitioned table, enabling Parquet page skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[Column | str] = (),
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._root = Folder(spark, path)
        self.data_path = f"{self._root.path}/data"

    def head(self) -> Commit:
        """Return the latest commit."""
        version = self._latest_number()
        return self._state(version) if version else Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._root.exists(_commit_file_path(1))

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits don't affect the returned DataFrame."""
        head = self.head()
        if head.number == 0:
            raise FileNotFoundError(f"No table has been stored at {self._root.path}")
        return self.scan(head.folders, head.schema)

    def replace(self, df: DataFrame, position: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written data."""
        head = self.head()
        folders = self.stage(df)
        self.commit(head, folders, df.schema, position)
        return self.scan(folders, df.schema)

    def append(self, df: DataFrame, position: int | None = None) -> None:
        """Append ``df`` without rewriting existing data. Its column names and types must match the table's."""
        self.replace_partitions([], df, position)

    def read_partitions(self, values: Iterable[int | str]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        head = self.head()
        return self.scan(_get_partition_folders(head, values), head.schema)

    def replace_partitions(
        self, values: Iterable[int | str], df: DataFrame, position: int | None = None
    ) -> None:
        """Atomically drop the given partitions and append ``df``, which must match the table's columns and types."""
        head = self.head()
        if head.number and column_types(head.schema) != column_types(df.schema):
            raise ValueError(
                f"Cannot append {df.schema.simpleString()} to {head.schema.simpleString()}"
            )
        dropped_folders = set(_get_partition_folders(head, values))
        retained_folders = [
            folder for folder in head.folders if folder not in dropped_folders
        ]
        self.commit(head, retained_folders + self.stage(df), df.schema, position)

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` without making it visible to readers, and return its data folders for ``commit``."""
        write_folder = f"_write=w{uuid4().hex}"
        if self.partition_by is None:
            df.write.parquet(f"{self.data_path}/{write_folder}")
            return [write_folder]
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        sorted_df = df.hint("rebalance", self.partition_by).sortWithinPartitions(
            self.partition_by, *self.sort_by
        )
        sorted_df.write.parquet(
            f"{self.data_path}/{write_folder}", partitionBy=self.partition_by
        )
        return [
            f"{write_folder}/{partition}"
            for partition in self._root.subfolders(f"data/{write_folder}")
        ]

    def stage_apart(self, df: DataFrame, condition: Column) -> list[list[str]]:
        """Stage rows matching ``condition`` separately from the rest, and return the folders of each group.

        Both groups are written in one pass, so ``df`` needs no caching. The table must be unpartitioned.
        """
        write_ids = [f"w{uuid4().hex}" for _ in range(2)]
        routed_df = df.withColumn(
            "_write", F.when(condition, write_ids[0]).otherwise(write_ids[1])
        )
        routed_df.write.parquet(self.data_path, mode="append", partitionBy="_write")
        return [
            (
                [f"_write={write_id}"]
                if self._root.exists(f"data/_write={write_id}")
                else []
            )
            for write_id in write_ids
        ]

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data folders with ``schema``. Columns missing from the files are null."""
        if not folders:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).select(null_columns)
        return self._files(folders, schema).select(schema.names)

    def folders_holding(
        self, snapshot: Commit, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the data folders in ``snapshot`` that contain any row selected by ``filter_rows``."""
        if not snapshot.folders:
            return []
        partition_columns = (
            ["_write", self.partition_by] if self.partition_by else ["_write"]
        )
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in partition_columns
        )
        matched_df = (
            filter_rows(self._files(snapshot.folders, snapshot.schema))
            .select(partition_columns)
            .distinct()
        )
        folders_by_path = {unquote(folder): folder for folder in snapshot.folders}
        return sorted(
            folders_by_path["/".join(row)]
            for row in matched_df.select(*path_segments).collect()
        )

    def commit(
        self,
        parent: Commit,
        folders: Sequence[str],
        schema: StructType,
        position: int | None = None,
    ) -> None:
        """Commit ``folders`` as the table's full contents. Fails if ``parent`` is no longer the latest commit."""
        metadata = {
            "schema": schema.jsonValue(),
            "folders": list(folders),
            "position": parent.position if position is None else position,
        }
        self._root.publish_text(
            _commit_file_path(parent.number + 1), json.dumps(metadata)
        )

    def retired_folders(self) -> list[str]:
        """Return the paths of data folders referenced only by older commits, for a retention policy to expire.

        Staged but uncommitted folders are never included.
        """
        head = self.head()
        previous_folders = {
            folder
            for version in range(1, head.number)
            for folder in self._state(version).folders
        }
        obsolete_folders = sorted(previous_folders - set(head.folders))
        return [
            f"{self.data_path}/{folder}"
            for folder in obsolete_folders
            if self._root.exists(f"data/{folder}")
        ]

    def _state(self, version: int) -> Commit:
        metadata = json.loads(self._root.read_text(_commit_file_path(version)))
        return Commit(
            version,
            StructType.fromJson(metadata["schema"]),
            metadata["folders"],
            metadata["position"],
        )

    def _files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data folders, including the ``_write`` partition column inferred from their paths."""
        reader = self.spark.read.schema(schema).option("basePath", self.data_path)
        return reader.parquet(*(f"{self.data_path}/{folder}" for folder in folders))

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._root.exists(_commit_file_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def find_tables(spark: SparkSession, path: str) -> Iterator[Table]:
    """Recursively yield every table at or below ``path``."""
    table = Table(spark, path)
    if table.exists():
        yield table
        return
    for name in Folder(spark, path).subfolders("."):
        if name != "checkpoint":
            yield from find_tables(spark, f"{path}/{name}")


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to data types, ignoring column order and nullability."""
    return {column.name: column.dataType.simpleString() for column in schema}


def get_partition_value(folder: str) -> str:
    """Parse the partition value from a data folder path, as a string."""
    return unquote(folder.rpartition("=")[2])


def _get_partition_folders(snapshot: Commit, values: Iterable[int | str]) -> list[str]:
    partition_values = set(map(str, values))
    return [
        folder
        for folder in snapshot.folders
        if get_partition_value(folder) in partition_values
    ]


def _commit_file_path(version: int) -> str:
    return f"commits/{version:010d}.json"

"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that exists for the lifetime of the application."""
    return Folder(spark, get_checkpoint_folder(spark)).make_temporary("tillhouse")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it has accurate size
    statistics for join planning and supports column pruning.
    """
    return _write_and_read_back(
        frame.sparkSession, frame, create_scratch_folder(frame.sparkSession)
    )


@contextmanager
def staged(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of the ``with`` block, reading it back through ``spark``.

    Useful for micro-batches, whose own session disables adaptive query execution and has no size statistics.
    """
    with Folder(spark, get_checkpoint_folder(spark)).temporary("tillhouse") as folder:
        yield _write_and_read_back(spark, frame, folder)


class ScratchTables(ExitStack):
    """Manages a job's intermediate tables. Each is deleted on release or when the ``with`` block exits."""

    def __init__(self) -> None:
        super().__init__()
        self._lifetimes: dict[DataFrame, ExitStack] = {}

    def write(self, frame: DataFrame) -> DataFrame:
        """Write a DataFrame to a scratch table and read it back."""
        cleanup_stack = self.enter_context(ExitStack())
        table = cleanup_stack.enter_context(staged(frame.sparkSession, frame))
        self._lifetimes[table] = cleanup_stack
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``write``. They must not be read afterwards."""
        for table in tables:
            self._lifetimes.pop(table).close()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_read_back(
    spark: SparkSession, frame: DataFrame, folder: str
) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return spark.read.schema(frame.schema).parquet(f"{folder}/rows")

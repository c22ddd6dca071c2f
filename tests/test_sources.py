"""Test landing zone reads, intermediate storage and atomic table writes."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_tables_equal
from tests.support.tables import values, write_landing_zone
from tillhouse.sources.constants import create_literal_df
from tillhouse.sources.landing import CSV_FORMAT, Landing
from tillhouse.sources.scratch import (
    ScratchTables,
    materialize,
    get_checkpoint_folder,
    staged,
)
from tillhouse.sources.table import Table


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(
        spark, pairs, "key int, value string"
    ).coalesce(1)


@pytest.mark.parametrize("kind", ["orc", "json", "csv"])
def test_all_file_formats_return_same_rows(spark, messy_shop, tmp_path, kind):
    orders_df = Landing(spark, messy_shop).read("raw_orders")
    orders_df.write.save(
        f"{tmp_path}/raw_orders.{kind}", kind, **(CSV_FORMAT if kind == "csv" else {})
    )
    assert_tables_equal(Landing(spark, str(tmp_path)).read("raw_orders"), orders_df)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        Landing(spark, str(tmp_path)).read("raw_orders")


def test_as_of_returns_only_rows_loaded_before_cutoff(spark, tmp_path):
    load_times = [datetime(2024, 1, 1), datetime(2024, 1, 2), None]
    landing_dir = write_landing_zone(
        tmp_path,
        raw_orders=[
            {"id": n, "_loaded_at": loaded_at} for n, loaded_at in enumerate(load_times)
        ],
    )
    assert values(
        Landing(spark, landing_dir).as_of(load_times[1]).read("raw_orders"), "id"
    ) == [(0,)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows((1, "a")))
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    with staged(spark, materialized_df) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists() and values(materialized_df) == [(1, "a")]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_replace_keeps_previous_snapshot_readable(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(rows((1, "a")))
    table.replace(previous_df.withColumn("value", F.upper("value")))
    assert (values(previous_df), values(table.read())) == ([(1, "a")], [(1, "A")])
    assert [
        path in previous_df.inputFiles()[0] for path in table.retired_folders()
    ] == [True]


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    stored_df = table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            stored_df.withColumn("value", F.raise_error("halfway").cast("string"))
        )
    assert values(table.read()) == [(1, "a")]


def test_commit_from_stale_snapshot_is_rejected(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    stale_snapshot = table.head()
    conflicting_df = rows((1, "slow"))
    table.replace(rows((1, "fast")))
    with pytest.raises(FileExistsError):
        table.commit(stale_snapshot, table.stage(conflicting_df), conflicting_df.schema)
    assert values(table.read()) == [(1, "fast")]


def test_files_staged_by_active_writer_are_not_eligible_for_cleanup(
    spark, rows, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "a")))
    table.stage(rows((2, "b")))
    assert table.retired_folders() == []


def test_append_records_position_and_rejects_schema_mismatch(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in range(5):
        table.append(rows((batch_id, "a")), position=batch_id)
    assert values(table.read()) == [(batch_id, "a") for batch_id in range(5)]
    assert table.head().position == 4
    with pytest.raises(ValueError, match="Cannot append"):
        table.append(rows((9, "a")).drop("value"))


def test_partition_values_preserve_nulls_and_special_characters(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path / "with space"), partition_by="value")
    records = [(1, None), (2, "a b/c"), (3, "plain")]
    assert values(table.replace(rows(*records))) == records
    matching_dirs = table.folders_holding(table.head(), lambda df: df.filter("key < 3"))
    assert values(table.scan(matching_dirs, table.head().schema)) == records[:2]
    assert values(table.replace(rows())) == []


def test_partitions_are_read_and_overwritten_independently(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.replace(rows((1, "old"), (2, "old"), (11, "old")))
    unaffected_files = table.read_partitions([11]).inputFiles()
    table.replace_partitions([1, 2], rows((1, "new"), (3, "new")))
    assert values(table.read()) == [(1, "new"), (3, "new"), (11, "old")]
    assert values(table.read_partitions([1, 2])) == [(1, "new")]
    assert table.read_partitions([11]).inputFiles() == unaffected_files


def test_scratch_tables_are_deleted_on_release_or_exit(rows):
    with ScratchTables() as scratch:
        released_df = scratch.write(rows((1, "a")))
        retained_df = scratch.write(rows((2, "b")))
        paths = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (released_df, retained_df)
        ]
        scratch.release(released_df)
        assert [path.exists() for path in paths] == [False, True]
    assert not paths[1].exists()

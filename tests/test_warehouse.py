"""Tests for table publishing and scratch directory handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from pricelens.runtime import (
    materialize,
    materialize_all,
    new_scratch_dir,
    temporary_scratch,
)
from pricelens.sources.warehouse import MissingTableError, Warehouse
from pricelens.tables import Table
from tests.compare import collect_sorted_rows

NUMBERS_TABLE = Table("numbers", "raw", {"id": "bigint", "label": "string"}, ("id",))


def make_numbers_df(spark, label_expr, num_rows=40):
    return spark.range(num_rows).selectExpr("id", f"{label_expr} AS label")


def test_missing_table_raises_unless_optional(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(NUMBERS_TABLE)
    empty_df = warehouse.read_or_empty(NUMBERS_TABLE)
    assert (empty_df.dtypes, empty_df.count()) == (
        list(NUMBERS_TABLE.columns.items()),
        0,
    )


def test_table_can_be_replaced_from_itself(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, "'0813'"))
    original_df = warehouse.read(NUMBERS_TABLE)
    original_dirs = [warehouse.current(NUMBERS_TABLE).folder]
    warehouse.replace(NUMBERS_TABLE, original_df.filter("id = 1"))
    assert original_df.count() == 40
    assert collect_sorted_rows(spark.table(warehouse.catalog_name(NUMBERS_TABLE))) == [
        (1, "0813")
    ]
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.root).read(NUMBERS_TABLE)
    ) == [(1, "0813")]
    assert warehouse.unused_folders(NUMBERS_TABLE) == original_dirs


def test_failed_or_unpublished_write_preserves_existing_table(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, "'old'", 1))
    with pytest.raises(PySparkException):
        warehouse.replace(
            NUMBERS_TABLE,
            make_numbers_df(spark, "if(id < 39, 'new', raise_error('lost'))"),
        )
    warehouse.stage(NUMBERS_TABLE, make_numbers_df(spark, "'new'"))
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(0, "old")]


def test_publish_rejects_conflicting_version(spark, warehouse):
    first, second = (
        warehouse.stage(NUMBERS_TABLE, make_numbers_df(spark, label, 1))
        for label in ("1", "2")
    )
    warehouse.publish(NUMBERS_TABLE, first)
    with pytest.raises(FileExistsError):
        warehouse.publish(NUMBERS_TABLE, second)
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(0, "1")]


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.namespace}_raw")
    make_numbers_df(spark, "'theirs'").write.saveAsTable(
        warehouse.catalog_name(NUMBERS_TABLE)
    )
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, "'ours'", 1))
    assert spark.table(warehouse.catalog_name(NUMBERS_TABLE)).count() == 40


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_is_cleaned_up_on_exit(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    persistent_paths = get_input_paths(materialize(spark.range(3)))
    with temporary_scratch(spark):
        temp_paths = get_input_paths(*materialize_all(spark.range(3)))
        assert all(map(Path.exists, temp_paths))
    assert all(map(Path.exists, persistent_paths)) and not any(
        map(Path.exists, temp_paths)
    )


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_session, "rows")

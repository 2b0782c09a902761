"""Tests for scratch storage, bounded collects and temporary directory cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tablesync.errors import TableSyncError, TooManyRows
from tablesync.session import (
    SCRATCH_DIR_CONFIG_KEY,
    ScratchTable,
    collect_small,
    materialized,
    new_scratch_path,
    with_shuffle_partitions,
)
from tablesync.storage import StoragePath
from tests.helpers import list_data_files, values


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "rows", bound=3)) == 3
    with pytest.raises(TooManyRows):
        collect_small(spark.range(4), "rows", bound=3)


def test_with_shuffle_partitions_preserves_other_configs_and_original_session(spark):
    original = spark.newSession()
    original.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    derived = with_shuffle_partitions(original, 2)
    assert derived.conf.getAll == original.conf.getAll | {
        "spark.sql.shuffle.partitions": "2"
    }
    assert original.conf.get("spark.sql.shuffle.partitions") == "8"


def test_materialized_writes_to_scratch_dir_and_cleans_up_on_exit(spark):
    scratch_dir = Path(spark.conf.get(SCRATCH_DIR_CONFIG_KEY))
    files_before = list_data_files(scratch_dir)
    with materialized(spark.range(3)) as materialized_df:
        assert values(materialized_df, "id") == [0, 1, 2]
        assert list_data_files(scratch_dir) > files_before
    assert list_data_files(scratch_dir) == files_before


def test_scratch_table_retains_only_latest_version(spark):
    scratch_dir = Path(spark.conf.get(SCRATCH_DIR_CONFIG_KEY))
    files_before = list_data_files(scratch_dir)
    df = spark.range(1, numPartitions=1)
    with ScratchTable() as scratch_table:
        for _ in range(3):
            df = scratch_table.replace(df.selectExpr("id + 1 AS id"))
            assert len(list_data_files(scratch_dir) - files_before) == 1
        assert values(df, "id") == [3]
    assert list_data_files(scratch_dir) == files_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TableSyncError, match=SCRATCH_DIR_CONFIG_KEY):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=fake_context), "anything"
        )


def test_temporary_path_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), StoragePath.of(
        spark, str(tmp_path)
    ).temporary():
        pass
    assert tmp_path.exists()

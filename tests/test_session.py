"""Tests that intermediate data is written only to the cluster's configured checkpoint directory."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from postwright.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    write_scratch_table,
    get_shared_folder,
)


def test_checkpoints_and_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    checkpointed_df = materialize(spark.range(5))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(shared_folder) in file
        for file in write_scratch_table(checkpointed_df).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_write_scratch_table_cleans_up_shuffle_files_and_restores_config(spark):
    def list_shuffle_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*"))

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    assert write_scratch_table(spark.range(100).repartition("id")).columns == ["id"]
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before and spark.conf.getAll == conf_before

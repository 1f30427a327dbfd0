from pathlib import Path
from types import SimpleNamespace

import pytest

from tidemark.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tidemark.session import run_concurrently


def mock_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(spark.conf.get(CHECKPOINT_SETTING) in file for file in df.inputFiles())


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def create_scratch_files():
        materialized_df = materialize(spark.range(1))
        return [
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        ]

    existing_files = create_scratch_files()
    with scratch_scope():
        scoped_files = (
            create_scratch_files() + run_concurrently(spark, create_scratch_files)[0]
        )
    assert all(file.exists() for file in existing_files + create_scratch_files())
    assert not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "spark://cluster.example"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_session_without_shared_dir(master), "store")


def test_local_mode_generates_unique_scratch_paths():
    session = mock_session_without_shared_dir("local[2]")
    assert new_scratch_path(session, "store") != new_scratch_path(session, "store")

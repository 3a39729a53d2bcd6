from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from stakeline.session import session_settings
from stakeline.workspace import (
    materialize,
    new_scratch_path,
    scratch_tables,
    get_shared_root,
    store,
)


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared/")
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path.startswith("hdfs:///shared/job-")
    assert first_path != second_path


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_cluster_session(None))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    get_shared_root(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(10))
    assert set(checkpoint_dir.iterdir()) - paths_before
    assert materialized_df.count() == 10


def test_scratch_tables_are_deleted_on_exit_and_stored_tables_remain(spark):
    with scratch_tables(spark) as store_scratch:
        scratch_df = store_scratch(spark.range(10))
        stored_df = store(scratch_df)
    assert not any(Path(urlparse(uri).path).exists() for uri in scratch_df.inputFiles())
    assert stored_df.count() == 10


def test_session_settings_are_restored_after_failure(spark):
    settings = {"spark.sql.shuffle.partitions": 3, "spark.stakeline.unused": "set"}
    original_values = [spark.conf.get(key, None) for key in settings]
    with pytest.raises(InterruptedError), session_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "set"]
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in settings] == original_values

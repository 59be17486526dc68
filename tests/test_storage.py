"""Tests for intermediate storage locations and temporary session config overrides."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from wickline.session import overridden
from wickline.storage import (
    SHARED_FOLDER_SETTING,
    new_workspace_path,
    scratch_tables,
    get_shared_folder,
)


def cluster_session(**settings):
    session = Mock(conf={"spark.master": "yarn", **settings})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_shared_folder():
    session = cluster_session(**{SHARED_FOLDER_SETTING: "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session())


def test_scratch_tables_are_deleted_on_exit_and_workspace_is_separate(spark):
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        files = [Path(uri.removeprefix("file:")) for uri in scratch_df.inputFiles()]
        assert scratch_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert not new_workspace_path(spark, "job").startswith(get_shared_folder(spark))


def test_settings_are_restored_even_after_a_failure(spark):
    original_conf = dict(spark.conf.getAll)
    overrides = {"spark.sql.shuffle.partitions": "99", "spark.wickline.sliceRows": "1"}
    with pytest.raises(OSError), overridden(spark, overrides):
        raise OSError
    assert dict(spark.conf.getAll) == original_conf

"""Test scratch storage for checkpoints and temporary tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from recordlens.sources.scratch import (
    checkpoint,
    make_rolling_checkpointer,
    get_scratch_dir,
    temporary_tables,
)
from tests.support import assert_same_rows


def make_fake_cluster_session(checkpoint_dir):
    """Return a mock cluster session whose SparkContext has no checkpoint directory set yet."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_fake_cluster_session("hdfs:///scratch")
    get_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_fake_cluster_session(None))


def test_checkpoint_reads_only_from_scratch_dir(spark):
    checkpointed_df = checkpoint(spark.range(3))
    assert_same_rows(checkpointed_df, [[0], [1], [2]])
    scratch_dir = get_scratch_dir(spark).removeprefix("file:")
    assert checkpointed_df.inputFiles() and all(
        scratch_dir in file for file in checkpointed_df.inputFiles()
    )


def test_temporary_tables_are_deleted_when_block_raises(spark):
    with pytest.raises(KeyError), temporary_tables(spark) as store:
        temp_df = store(spark.range(3))
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        result = checkpoint(temp_df)
        assert files and all(file.exists() for file in files)
        raise KeyError
    assert not any(file.exists() for file in files)
    assert_same_rows(result, [[0], [1], [2]])


def test_rolling_checkpointer_retains_only_latest_checkpoint(spark):
    store = make_rolling_checkpointer(spark)
    first_df = store(spark.range(3))
    files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert all(map(Path.exists, files))
    assert_same_rows(store(first_df.filter("id > 1")), [[2]])
    assert not any(map(Path.exists, files))

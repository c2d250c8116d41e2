"""Tests for work directory resolution and the row limit on collects to the driver."""

from unittest.mock import Mock

import pytest

from tillwatch.errors import TillwatchError
from tillwatch.runtime import collect_bounded, new_work_dir, get_shared_dir


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    """Return a mock SparkSession on a cluster. The URIs used with it are fictitious."""
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_dir(session, "report").startswith("hdfs:///shared/report-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(TillwatchError, match="Set spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "The table").num_rows == 5
    with pytest.raises(TillwatchError, match="more than the supported 5 rows"):
        collect_bounded(spark.range(6), 5, "The table")

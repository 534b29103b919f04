"""Where jobs without a given target write their output."""

import pytest

from adtrail.session import shared_work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """A stand-in with just the session attributes the helper reads."""

    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint_dir)


def test_uses_the_configured_shared_folder():
    spark = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    path = shared_work_dir(spark, "export")
    assert path.startswith("hdfs://nn/shared/ckpt/export-")
    assert shared_work_dir(spark, "export") != path


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_work_dir(_Session("spark://host:7077"), "export")


def test_local_session_without_folder_gets_a_fresh_one():
    spark = _Session("local[2]")
    path = shared_work_dir(spark, "export")
    assert spark.sparkContext.checkpoint_dir is not None
    assert path.startswith(spark.sparkContext.checkpoint_dir.rstrip("/") + "/export-")

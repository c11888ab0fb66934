"""Intermediate tables live in the shared folder that the session names."""

import pytest

from minutebars import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, values, master):
        self.conf = _Conf(values)
        self.master = master
        self.dir = None

    def getConf(self):
        return self.conf

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, values, master="spark://host:7077"):
        self.sparkContext = _Context(values, master)
        self.conf = _Conf({"spark.sql.warehouse.dir": "/data/warehouse"})


def test_configured_folder_is_used():
    s = _Session({"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert session.checkpoint_dir(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.dir == "hdfs://shared/ckpt"
    assert session.scratch_dir(s, "days").startswith("hdfs://shared/ckpt/days-")


def test_missing_setting_is_an_error_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(_Session({}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(_Session({}, "local-cluster[2,1,1024]"))


def test_local_session_uses_its_warehouse():
    assert session.checkpoint_dir(_Session({}, "local[4]")) == "/data/warehouse/_intermediate"


def test_real_session_folder(spark):
    assert session.checkpoint_dir(spark)
    assert session.materialize(spark.range(5), "probe").count() == 5

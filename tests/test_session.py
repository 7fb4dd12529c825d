import pytest

from sensorflow.session import checkpoint_root


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder + "/abc"


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Session:
    """A stand-in session holding only what the checkpoint lookup reads."""

    def __init__(self, master, setting=None, folder=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master, folder)


def test_setting_wins():
    assert checkpoint_root(_Session("yarn", "s3a://bucket/ck/")) == "s3a://bucket/ck"


def test_context_folder_is_used():
    assert checkpoint_root(_Session("yarn", None, "hdfs:///ck/x")) == "hdfs:///ck/x"


def test_local_master_gets_its_own_folder():
    assert checkpoint_root(_Session("local[8]")).startswith("file:")


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://host:7077"))

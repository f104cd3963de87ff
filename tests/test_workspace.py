"""Where jobs and streams put their folders."""

import pytest

from odflow import workspace


class _Context:
    def __init__(self, master, checkpoint=None, conf=None):
        self.master = master
        self._checkpoint = checkpoint
        self._conf = conf or {}

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = f"{path}/run"

    def getConf(self):
        return self

    def get(self, key, default=None):
        return self._conf.get(key, default)


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Session:
    """A stand-in exposing only what the workspace helpers read."""

    def __init__(self, master, checkpoint=None, session_conf=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(session_conf or {})


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError):
        workspace.checkpoint_root(_Session("yarn"))


def test_cluster_uses_the_configured_folder():
    session = _Session("yarn", session_conf={"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert workspace.checkpoint_root(session) == "hdfs:///shared/ckpt/run"
    assert workspace.new_work_folder(session, "job").startswith("hdfs:///shared/ckpt/run/odflow/job-")


def test_existing_checkpoint_folder_is_kept():
    session = _Session("yarn", checkpoint="s3a://bucket/ckpt/abc")
    assert workspace.checkpoint_root(session) == "s3a://bucket/ckpt/abc"


def test_local_session_gets_a_temporary_folder():
    session = _Session("local[2]")
    assert "odflow-checkpoints-" in workspace.checkpoint_root(session)

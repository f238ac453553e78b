"""Where stored tables and checkpoints go."""

import pytest

from goldvein.llm.scratch import Scratch
from goldvein.sources.store import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, current=None, conf=None):
        self.master, self.current, self._conf, self.set_to = master, current, _Conf(conf or {}), None

    def getCheckpointDir(self):
        return self.current

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.set_to = path
        self.current = path


class _Session:
    def __init__(self, context, conf=None):
        self.sparkContext, self.conf = context, _Conf(conf or {})


def test_existing_checkpoint_folder_is_used():
    ctx = _Context("spark://cluster:7077", current="hdfs://shared/ckpt/app")
    assert checkpoint_root(_Session(ctx)) == "hdfs://shared/ckpt/app" and ctx.set_to is None


def test_configured_folder_is_registered():
    ctx = _Context("spark://cluster:7077")
    assert checkpoint_root(_Session(ctx, {"spark.checkpoint.dir": "hdfs://shared/ckpt"})) == "hdfs://shared/ckpt"


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(_Context("spark://cluster:7077")))


def test_local_mode_falls_back_to_a_private_folder():
    ctx = _Context("local[4]")
    assert checkpoint_root(_Session(ctx)) == ctx.set_to and "goldvein-checkpoints-" in ctx.set_to


def test_intermediate_tables_are_stored_tightly(spark):
    kept = Scratch(spark)
    saved = kept.save(spark.range(10))
    assert saved.count() == 10 and all(".zstd." in f for f in saved.inputFiles())
    kept.drop()

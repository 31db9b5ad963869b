"""Where jobs keep the tables they write.

Written tables live under one shared root: the session setting ``auspex.store.dir`` if
present, otherwise the cluster's ``spark.checkpoint.dir``. Both are shared folders on a
cluster. Only a local-mode session with neither setting gets a private scratch folder,
which is then also installed as its checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "auspex.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for local sessions without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="auspex-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "auspex-store")


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the tables written from the landed feeds in ``data_dir``.

    Different landing folders get different table folders, so jobs over several data sets
    never overwrite each other's results.
    """
    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:16]
    return os.path.join(store_root(spark), digest)

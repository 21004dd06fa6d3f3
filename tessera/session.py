"""Session helpers: where jobs keep their outputs and checkpoints.

Every job that stores something (marts, models, stream checkpoints, exports)
writes below one shared root. The root is the folder the cluster names in
``spark.checkpoint.dir``, so that all executors and any restarted driver see
the same files. Only a local-mode session with no such setting gets a fresh
scratch folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, read from the session.

    Order: the ``spark.checkpoint.dir`` setting, then the context's
    checkpoint folder. A local session with neither gets a new scratch
    folder, which is also set as its checkpoint folder. A cluster session
    with neither raises, since a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = spark.sparkContext.getCheckpointDir()
    ensure_checkpoint_dir(spark, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Make ``Dataset.checkpoint()`` usable: point the context at the root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root or shared_root(spark))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/tessera/{job}/{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore them.

    A streaming query copies the session's settings when it starts and
    keeps its shuffle partition count in its checkpoint, so settings made
    around ``start()`` belong to that query alone.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

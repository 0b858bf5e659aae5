"""Session-level helpers: where jobs write, how lineage is cut, code shipping.

Every job that writes (models, metrics documents, audit and quarantine tables,
stream checkpoints) writes under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a local
session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CKPT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    A local session with neither gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CKPT_KEY, None) or spark.conf.get(_CKPT_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CKPT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="modelyard-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder under the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/modelyard/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    Used where a plan must be computed exactly once, for example when later
    steps depend on the partition a row landed in, and to cut long lineage so a
    lost executor does not force recomputation from the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

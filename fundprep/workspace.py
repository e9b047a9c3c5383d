"""Where jobs write intermediate and output tables.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor or a restarted driver finds the
written data again. Only on a local master with no such setting does a job
pick a fresh local folder (and records it as the checkpoint folder).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only when
    it is unset and the master is local."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
        )
    root = tempfile.mkdtemp(prefix="fundprep-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

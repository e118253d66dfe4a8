"""Where jobs keep their tables when the caller gives no location.

Stored tables and stream checkpoints must live on storage that every executor
and a restarted driver can reach.  The session's ``spark.checkpoint.dir`` names
that shared folder on a cluster, so it is the root used here.  Only a local
session without the setting gets a private temporary folder, registered as its
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session without it.

    The setting is also registered as the context's checkpoint directory when
    it is not yet, so ``DataFrame.checkpoint`` writes to the same shared place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

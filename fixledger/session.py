"""Session-level helpers shared by all jobs: size-checked broadcast and shared scratch space."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows for a side that is broadcast to every executor. Dictionary
# tables hold a few thousand rows at most; anything larger is joined by shuffle.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The count runs on the (small, usually cached) side only. Larger inputs fall back
    to a shuffle join chosen by Catalyst and AQE.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh folder of its own; on a
    cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
        root = tempfile.mkdtemp(prefix="fixledger-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into the session's checkpoint folder.

    Used for small derived tables (dictionary layouts) that many message jobs join, so
    their plans stay short, and where several actions must see identical rows even
    when executors are lost between them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

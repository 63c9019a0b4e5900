"""Shared folders for written tables, exports and streaming checkpoints.

Jobs that write (exports, quarantines, stream state) put their files under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.  Each run
takes a fresh sub-folder, so a run never touches another run's files.  Only in
local mode, where no shared folder is configured, a temporary folder is set as
the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="treeline-checkpoints-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """A path, not yet existing, for one run's output under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")

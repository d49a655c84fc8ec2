"""Where jobs keep the tables they write.

Jobs write their outputs and intermediate tables under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a private scratch folder, so that tests and notebooks work
out of the box; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shopfloor-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/shopfloor/{job}/{uuid.uuid4().hex}"

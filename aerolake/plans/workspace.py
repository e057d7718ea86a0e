"""Where jobs keep intermediate and written tables.

The work area is ``spark.checkpoint.dir`` of the session, a folder that all
executors share. Only a local session without one gets a private temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set first on a local session without one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_area(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the session's work area."""
    return f"{shared_root(spark)}/aerolake/{job}/{uuid.uuid4().hex}"

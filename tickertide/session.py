"""Session settings and the shared work folder.

Work that must survive the loss of an executor (lineage cuts, staged tables)
goes under the folder the cluster names in ``spark.checkpoint.dir``.  Only
when it is unset, as in a local run, is a local folder chosen and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Use UTC for every time conversion that depends on the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder.

    Only a local-mode session without the setting gets a fresh local folder;
    on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect: the server's setting is all there is.
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder") from None
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if configured:
        if not current:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        # Executors on other machines cannot see a folder on this one.
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tickertide-")
    context.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

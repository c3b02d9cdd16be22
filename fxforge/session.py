"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: ANSI arithmetic, adaptive
# execution (skew splitting and partition coalescing at run time) and a UTC
# session clock, so that wall-clock timestamps never shift with the host zone.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "fxforge",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts go there, because it
    is storage every executor can reach. The setting is read from the session;
    only a local-mode session without one gets a folder of its own.
    """
    location = spark.sparkContext.getCheckpointDir()
    if not location:
        location = spark.conf.get("spark.checkpoint.dir", None)
    if not location and spark.sparkContext.master.startswith("local"):
        # In local mode this machine is the whole cluster, so a folder of its
        # own is shared by every executor thread.
        location = tempfile.mkdtemp(prefix="fxforge-")
        spark.sparkContext.setCheckpointDir(location)
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by "
            "all executors before running jobs that write tables"
        )
    return location.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The folder of the published tables: the same on every run.

    It is named by ``spark.fxforge.warehouse``, or else lies in the folder that
    ``spark.checkpoint.dir`` names.
    """
    root = spark.conf.get("spark.fxforge.warehouse", None)
    if not root:
        root = f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_dir(spark)).rstrip('/')}/fxforge/warehouse"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/fxforge/{purpose}-{uuid.uuid4().hex[:12]}"

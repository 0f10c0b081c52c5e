"""Session defaults and the shared work folder.

Jobs that write (snapshots, exports, stream checkpoints) need a folder every
executor can reach.  They take it as an argument; when a caller leaves it out,
a fresh sub-folder of the session's ``spark.checkpoint.dir`` is used, which on
a cluster names shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall times, adaptive execution, no UI server.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "airlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Run the session in UTC: days, hours and time literals of every job are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_shared(master: str, folder: str) -> bool:
    """Whether all tasks see the same ``folder``: always on one machine, else unless it is on local disk."""
    return master.split("[")[0] == "local" or not folder.startswith(("file:", "/"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``; when
    neither is set it falls back to a folder under the session's warehouse
    and registers it as the checkpoint folder, so ``DataFrame.checkpoint()``
    works too.  On a cluster a warehouse on local disk is refused, since
    executors would each write to their own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/airlens-checkpoints"
            if not is_shared(sc.master, root):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str, folder: str | None = None) -> str:
    """Return ``folder``, or a new unique folder under the checkpoint root."""
    if folder:
        return folder.rstrip("/")
    return f"{checkpoint_root(spark)}/airlens-{purpose}-{uuid.uuid4().hex[:12]}"

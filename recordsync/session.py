"""Spark session helpers and the shared working folder.

Jobs that write intermediate or output data put it under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors, so
lineage cuts and outputs survive the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on.  Names resolve case-insensitively because
#: the HR sources spell one column several ways; UTC keeps timestamp-free
#: ``timestamp_ntz`` values and text times stable across machines.
BASE_CONF = {
    "spark.sql.caseSensitive": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every seen document id; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "recordsync", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's base settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a private folder; a cluster session without it is an
    error, because a machine-local folder would not survive executor loss.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no local context; the server's
        # setting names the folder.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="recordsync-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one job output."""
    return f"{shared_dir(spark).rstrip('/')}/recordsync/{name}-{uuid.uuid4().hex}"


def fresh_table_name(name: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{name}_{uuid.uuid4().hex[:12]}"

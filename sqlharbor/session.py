"""Session settings and shared storage locations.

Every job in this package runs inside a caller-supplied ``SparkSession``.
``harbor_session`` builds one with the settings the jobs are tuned for;
``scratch_root`` picks the shared folder where jobs checkpoint and stage
intermediate tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI semantics for statement replays, UTC for
# timestamp arithmetic, AQE for runtime coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def harbor_session(master: str | None = None, shuffle_partitions: int | None = None,
                   app_name: str = "sqlharbor", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if key != "spark.ui.enabled":
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local-mode session names none (a test run on one machine), a fresh
    folder under the system temp directory is created and registered. A
    session on a cluster must name a shared folder: a machine-local one would
    not be reachable by every executor, so its absence is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="sqlharbor-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")

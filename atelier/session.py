"""SparkSession construction and the settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Session-level SQL settings the operators are tuned for; ``build_session``
# applies them. Spark's own defaults already enable adaptive execution, so jobs
# also run correctly on a session built elsewhere.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming deduplication keeps one entry per id; RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "atelier",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    The web UI stays off: jobs are batch programs and report through logs and
    written documents.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SQL_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def raise_window_limit(spark: SparkSession, k: int) -> None:
    """Let Catalyst insert a partial per-group top-k before the shuffle for limits up to ``k``.

    Without this, a ``row_number() <= k`` filter with ``k`` above the default
    threshold (1000) ships every row of a hot group to one task.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if current >= 0 and current < k:
        spark.conf.set(key, str(k))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for local sessions.

    On a cluster the folder comes from ``spark.checkpoint.dir``; a job never
    falls back to a machine-local folder there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="atelier-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder

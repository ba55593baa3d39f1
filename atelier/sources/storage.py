"""Publishing layers as versioned folders so readers never see half a write.

A layer lives at ``<root>/<name>/`` and each write goes to a fresh version
folder ``v=<stamp>-<run>``. Spark's committer writes ``_SUCCESS`` only when
the whole job has committed, so readers take the newest version that has it.
A failed attempt leaves an incomplete folder that no reader picks, and a rerun
publishes one complete layer. Paths can be any Hadoop filesystem URI.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from atelier.session import ensure_checkpoint_dir


def new_run_id() -> str:
    """Eight hex characters identifying one run."""
    return uuid.uuid4().hex[:8]


def utc_now_iso() -> str:
    return _dt.datetime.now(_dt.timezone.utc).isoformat()


def output_root(spark: SparkSession, sub: str = "atelier") -> str:
    """Shared folder for layers written by the jobs.

    The setting ``spark.atelier.output.dir`` names it; without one it lies under
    the checkpoint folder, and clearing that would delete the layers too.
    """
    return f"{(spark.conf.get('spark.atelier.output.dir', None) or ensure_checkpoint_dir(spark)).rstrip('/')}/{sub}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _version_name(run_id: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v={stamp}-{run_id}"


def list_versions(spark: SparkSession, layer_path: str) -> list[str]:
    """Complete versions of a layer, oldest first."""
    fs, p = _fs(spark, layer_path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(f"{layer_path.rstrip('/')}/{name}")
    return sorted(out)


def list_batch_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of complete ``batch=...`` folders under ``path`` (those with ``_SUCCESS``)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith("batch=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))


def latest_version(spark: SparkSession, layer_path: str) -> str | None:
    versions = list_versions(spark, layer_path)
    return versions[-1] if versions else None


def publish_parquet(df: DataFrame, layer_path: str, run_id: str | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of a Parquet layer and return the version path."""
    path = f"{layer_path.rstrip('/')}/{_version_name(run_id or new_run_id())}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_layer(spark: SparkSession, layer_path: str) -> DataFrame:
    """Scan the newest complete version of a Parquet layer."""
    version = latest_version(spark, layer_path)
    if version is None:
        raise FileNotFoundError(f"no complete version under {layer_path}")
    return spark.read.parquet(version)


def publish_csv(df: DataFrame, layer_path: str, run_id: str | None = None, null_value: str = "") -> str:
    """Export a headered CSV version; quotes inside values are doubled and spaces at their ends stay.

    With a ``null_value`` that no text has, readers can tell NULL from empty text.
    """
    path = f"{layer_path.rstrip('/')}/{_version_name(run_id or new_run_id())}"
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", null_value).option("quoteAll", False).csv(path))
    return path


def publish_json_rows(df: DataFrame, layer_path: str, run_id: str | None = None) -> str:
    """Write rows as JSON Lines in a new version folder."""
    path = f"{layer_path.rstrip('/')}/{_version_name(run_id or new_run_id())}"
    df.write.mode("errorifexists").json(path)
    return path


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Save a managed catalog table in ``buckets`` buckets of ``key``, each sorted by it.

    Tables with equal buckets of their join keys join without moving a row. The
    name must be free. Rows go to their bucket first, so each bucket is one file.
    """
    (df.repartition(buckets, key).write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet") -> None:
    """Point a catalog table at a published layer version.

    The table is unmanaged: re-registering swaps the definition to the new
    version without copying data, and dropping it never deletes a layer.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=source)

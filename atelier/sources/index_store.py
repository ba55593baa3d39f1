"""A vector index stored in buckets, so that a small update rewrites only the buckets of its ids.

A record's bucket follows from its id. A manifest names the folder that holds each
bucket; an update writes new folders for its own buckets and then a new manifest,
so readers see either the old index or the new one. One update runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.operators.retrieval import apply_upserts
from atelier.sources import storage

BUCKETS = 64
MANIFEST = "bucket int, buckets int, path string"


def index_manifest(spark: SparkSession, folder: str) -> dict[int, tuple[int, str]]:
    """The number of buckets and the folder of each bucket that has records; at most one entry per bucket."""
    version = storage.latest_version(spark, f"{folder}/manifest")
    return {r.bucket: (r.buckets, r.path) for r in spark.read.schema(MANIFEST).json(version).collect()} if version else {}


def read_index(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All records of the index in ``folder``; an index without records has the given ``schema``."""
    paths = [path for _, path in index_manifest(spark, folder).values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_index(updates: DataFrame, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Apply update batches to the index in ``folder`` and return the rejected ones.

    ``updates`` is what ``apply_upserts`` takes. ``buckets`` counts for a new index only. Buckets without an id in
    ``updates`` are neither read nor written.
    """
    spark = updates.sparkSession
    known = index_manifest(spark, folder)
    buckets = next(iter(known.values()))[0] if known else buckets
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    touched = [r[0] for r in updates.select(bucket).distinct().collect()]  # at most one row per bucket
    old = [known[b][1] for b in touched if b in known]
    final, rejected = apply_upserts(updates, spark.read.parquet(*old) if old else None)
    path = f"{folder}/data/{storage.new_run_id()}"
    placed = final.withColumn("_bucket", bucket)
    placed.repartition(F.col("_bucket")).write.partitionBy("_bucket").parquet(path)
    written = spark.read.schema(placed.schema).parquet(path).select("_bucket").distinct().collect()
    now = known | {r[0]: (buckets, f"{path}/_bucket={r[0]}") for r in written}
    rows = [(b, n, p) for b, (n, p) in sorted(now.items())]
    storage.publish_json_rows(spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{folder}/manifest")
    return rejected

"""The catalogue layers run in sequence, each reading the layer published before it.

This is the scheduled form of the Bronze, Silver and Gold jobs: Bronze is
published from the raw table, Silver is cleaned from the published Bronze
version, and Gold is built from the published Silver version, so every layer
can be re-run on its own from its input layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import sampling
from atelier.plans import catalogue
from atelier.sources import storage
from atelier.sources.tables import GOLD_COLUMNS, SILVER_COLUMNS


def run_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Bronze, then Silver from Bronze, then Gold from Silver; one row per layer with its size.

    Returns ``(layer, version, rows)`` where ``version`` is the published folder.
    """
    root = storage.output_root(spark)
    run_id, ts = storage.new_run_id(), storage.utc_now_iso()
    raw = catalogue.load_raw(spark, tables_dir)
    bronze_path = storage.publish_parquet(catalogue.bronze_frame(raw, run_id, ts), f"{root}/layers/bronze", run_id)
    bronze = storage.read_layer(spark, f"{root}/layers/bronze")
    silver_path = storage.publish_parquet(catalogue.silver_frame(bronze), f"{root}/layers/silver", run_id)
    silver = storage.read_layer(spark, f"{root}/layers/silver").select(*SILVER_COLUMNS)
    kept = sampling.cap_per_class(silver, "style", "phash", catalogue.STYLE_CAP, catalogue.SEED,
                                  salt="cap").checkpoint(eager=True)
    gold, _ = catalogue.encode_and_split(kept, catalogue.vocabularies(kept))
    gold_path = storage.publish_parquet(gold, f"{root}/layers/gold", run_id, partition_by=["split"])
    parts = []
    for layer, path in (("bronze", bronze_path), ("silver", silver_path), ("gold", gold_path)):
        df = spark.read.parquet(path)
        cols = GOLD_COLUMNS if layer == "gold" else None
        df = df.select(*cols) if cols else df
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select(F.lit(layer).alias("layer"), F.lit(path).alias("version"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Input that differs from what was declared or expected neither stops a job nor loses rows."""

from __future__ import annotations

import json
import time
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from atelier.operators import losses, quality
from atelier.operators.sequence import dense_position, prefix_sums
from atelier.plans import catalogue, evaluation
from atelier.sources import storage
from atelier.sources.tables import read_csv, read_manifest


def test_csv_keeps_spaces_empty_text_and_null(spark, tmp_path):
    df = spark.createDataFrame([(1, " a "), (2, ""), (3, None), (4, 'q"x')], "k int, v string")
    path = storage.publish_csv(df, str(tmp_path / "csv"), null_value="\\N")
    assert sorted(map(tuple, read_csv(spark, path, df.schema, "\\N").collect())) == sorted(map(tuple, df.collect()))


def test_null_groups_have_positions_and_sums(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 5)], "g string, v long")
    assert sorted(map(str, dense_position(df, ["g"], ["v"]).select("g", "position").collect())) == sorted(
        ["Row(g=None, position=0)", "Row(g=None, position=1)", "Row(g='a', position=0)"])
    assert {(r.g, r.v): r.before_v for r in prefix_sums(df, ["g"], ["v"], ["v"]).collect()} == {(None, 1): 0, (None, 2): 1, ("a", 5): 0}


def test_bronze_takes_missing_mistyped_and_extra_columns(spark, tmp_path, sf01):
    raw = spark.read.parquet(f"{sf01}/artworks.parquet").limit(50)
    odd = (raw.drop("description").withColumn("width", F.col("width").cast("string")).withColumn("extra", F.lit(1))
           .withColumn("subset", F.when(F.col("filename").like("%1%"), "null")))
    odd.write.parquet(str(tmp_path / "artworks.parquet"))
    assert catalogue.bronze_ingest(spark, str(tmp_path)).count() == 50
    report = catalogue.bronze_quality_report(spark, str(tmp_path)).first()
    check = report["schema_validation"]
    assert not check["schema_valid"] and "description" in str(check["missing_columns"]) and "extra" in str(check["unexpected_columns"])
    assert {None, "null"} == {r["value"] for r in report["data_quality"]["subset_distribution"]}


def test_manifest_of_one_indented_array(spark, tmp_path):
    (tmp_path / "m.json").write_text(json.dumps([{"id": 1, "split": "val"}, {"id": 2, "split": "train"}], indent=2))
    assert [r.id for r in read_manifest(spark, str(tmp_path / "m.json"), "id long, split string", "val", array=True).collect()] == [1]


def test_sketch_counts_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "v string")
    assert df.agg(quality.approx_distinct("v", True)).first()[0] == 3


def test_metrics_without_test_rows(spark, tmp_path, sf01):
    spark.read.parquet(f"{sf01}/scored_examples.parquet").where("split != 'test'").limit(20).write.parquet(str(tmp_path / "scored_examples.parquet"))
    assert evaluation.evaluate_test_metrics(spark, str(tmp_path)).count() == 0


def test_large_mask_is_quick(spark):
    mask = bytes([0, 127, 128, 255]) * (224 * 56)
    df = spark.createDataFrame([(mask,)], "mask binary").select(losses.mask_targets("mask").alias("t"))
    df.count()
    start = time.time()
    assert df.first()["t"] == [0.0, 0.0, 1.0, 1.0] * (224 * 56)
    assert time.time() - start < 10

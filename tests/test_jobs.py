"""Whole jobs: laws that tie queries together, streaming restarts, approximate search quality and plans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from atelier.plans import catalogue, evaluation, heads, training
from atelier.sources import storage
from atelier.sources.tables import RAW_COLUMNS


def test_stage_counts_laws(spark, sf01):
    counts = {r["stage"]: r["rows"] for r in catalogue.layer_stage_counts(spark, sf01).collect()}
    order = ["raw", "bronze", "excluded", "deduplicated", "silver", "gold"]
    assert all(counts[a] >= counts[b] for a, b in zip(order, order[1:]))
    rejects = catalogue.silver_rejects_frame(catalogue.load_raw(spark, sf01))
    by_reason = {r["reason"]: r["count"] for r in rejects.groupBy("reason").count().collect()}
    assert by_reason["excluded"] == counts["bronze"] - counts["excluded"]
    assert by_reason["duplicate"] == counts["excluded"] - counts["deduplicated"]
    assert by_reason["size"] == counts["deduplicated"] - counts["silver"]


def test_bronze_keeps_every_row_and_adds_lineage(spark, sf01):
    bronze = catalogue.bronze_ingest(spark, sf01)
    raw = catalogue.load_raw(spark, sf01)
    assert bronze.select(*RAW_COLUMNS).exceptAll(raw.select(*RAW_COLUMNS)).count() == 0
    assert raw.select(*RAW_COLUMNS).exceptAll(bronze.select(*RAW_COLUMNS)).count() == 0
    lineage = bronze.select("ingestion_timestamp", "source_dataset", "schema_version", "ingestion_id").distinct()
    row = lineage.collect()
    assert len(row) == 1 and row[0]["schema_version"] == "1.0" and len(row[0]["ingestion_id"]) == 8


def _last_report(spark, name):
    return spark.read.json(storage.latest_version(spark, f"{storage.output_root(spark)}/reports/{name}"))


def test_counts_taken_while_writing_agree_with_the_data(spark, sf01):
    catalogue.bronze_ingest(spark, sf01)
    raw = catalogue.load_raw(spark, sf01)
    report = _last_report(spark, "bronze_quality").first()
    want = catalogue.bronze_quality_report(spark, sf01).first().data_quality
    assert report.record_count == want.record_count and report.multi_genre_entries == want.multi_genre_entries
    assert {k: v for k, v in report.null_counts.asDict().items() if v} == want.null_counts
    assert (report.min_width, report.max_height) == (want.dimensions.min_width, want.dimensions.max_height)
    assert abs(report.approx_unique_phashes / want.unique_phash_count - 1) < 0.05
    assert report.approx_unique_styles == want.unique_styles
    catalogue.silver_clean(spark, sf01)
    stages = {r.stage: r.rows for r in catalogue.stage_counts(raw).collect()}
    written = {r.stage: r.rows for r in _last_report(spark, "silver_counts").collect()}
    assert written == {s: stages[s] for s in ("raw", "excluded", "deduplicated", "silver")}


def test_gold_laws(spark, sf01):
    gold = catalogue.gold_frame(spark, sf01)
    vocab = catalogue.gold_vocabularies(spark, sf01)
    sizes = {r["kind"]: r["n"] for r in vocab.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    r = gold.agg(F.max("style_idx").alias("s"), F.max("genre_idx").alias("g"), F.max("artist_idx").alias("a"),
                 F.min("style_idx").alias("s0")).first()
    assert r["s0"] >= 0 and r["s"] < sizes["style"] and r["g"] < sizes["genre"] and r["a"] < sizes["artist"]
    assert {x["split"] for x in gold.select("split").distinct().collect()} <= {"train", "val", "test"}


def test_per_class_f1_agrees_with_weighted_f1(spark, sf01):
    pc = evaluation.per_class_metrics(spark, sf01)
    weighted = {(r["run_id"], r["task"]): r["f"] for r in pc.groupBy("run_id", "task").agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f")).collect()}
    metrics_rows = evaluation.test_metrics_frame(spark, sf01).collect()
    for m in metrics_rows:
        for task in ("style", "genre"):
            assert abs(weighted[(m["run_id"], task)] - m[f"{task}_f1"]) < 1e-9


def test_heads_may_take_the_iterations_their_accuracy_was_measured_with():
    assert heads.DEFAULTS["maxIter"] == 100


def test_fitted_heads_reach_logit_accuracy(spark, sf01):
    fitted = {r["task"]: r for r in heads.fit_heads(spark, sf01).collect()}
    rows = heads.final_run_rows(spark, sf01).where(F.col("split") == "test")
    preds = evaluation.with_predictions(rows)
    for task in ("style", "genre"):
        base = preds.agg(F.avg((F.col(f"{task}_pred") == F.col(f"{task}_idx")).cast("double"))).first()[0]
        assert fitted[task]["test_accuracy"] >= base - 0.05
    base_h = preds.agg(F.avg((F.col("hidden_detected").cast("double") == F.col("hidden_target")).cast("double"))).first()[0]
    assert fitted["hidden"]["test_accuracy"] >= base_h - 0.05


def test_plans_stay_in_the_jvm_and_limit_groups(spark, sf01):
    silver = catalogue.silver_frame(catalogue.load_raw(spark, sf01))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    capped = catalogue.capped_frame(silver)
    cplan = capped._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in cplan or "windowgrouplimit" in cplan.lower()


def test_scan_pushes_filters_and_prunes_columns(spark, sf01):
    df = catalogue.size_range_filter(spark, sf01).select("filename")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "width" in plan


def test_validation_totals_feed_early_stopping(spark, sf01):
    losses = training.epoch_losses(spark, sf01)
    assert losses.where(F.col("batches") == 0).where(F.col("loss").isNotNull()).count() == 0
    stops = training.early_stopping(spark, sf01)
    assert stops.where(F.col("epochs_seen") < 1).count() == 0


def test_layers_chain_through_published_versions(spark, sf01):
    from atelier.plans import pipeline
    layers = {r["layer"]: r for r in pipeline.run_layers(spark, sf01).collect()}
    counts = {r["stage"]: r["rows"] for r in catalogue.layer_stage_counts(spark, sf01).collect()}
    assert [layers[k]["rows"] for k in ("bronze", "silver", "gold")] == [counts["bronze"], counts["silver"],
                                                                         counts["gold"]]
    silver = spark.read.parquet(layers["silver"]["version"]).select(*catalogue.SILVER_COLUMNS)
    assert silver.exceptAll(catalogue.silver_frame(catalogue.load_raw(spark, sf01))).count() == 0

"""Jobs whose output is not fixed by a statement: checked by laws, brute force and round trips."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from atelier.plans import batches, catalogue, evaluation, heads


def test_quality_report_agrees_with_single_audits(spark, sf01):
    report = catalogue.bronze_quality_report(spark, sf01).first()
    dq = report["data_quality"]
    stats = catalogue.phash_duplicate_stats(spark, sf01).first()
    assert dq["record_count"] == stats["record_count"] == report["record_count"]
    assert dq["unique_phash_count"] == stats["unique_phash"]
    card = catalogue.catalogue_cardinalities(spark, sf01).first()
    assert dq["unique_artists"] == card["unique_artists"] and dq["unique_styles"] == card["unique_styles"]
    assert dq["multi_genre_entries"] == catalogue.multi_genre_count(spark, sf01).first()[0]
    nulls = {r["column"]: r["nulls"] for r in catalogue.required_null_counts(spark, sf01).collect()}
    assert dict(report["required_column_violations"]) == nulls
    styles = {r["style"]: r["rows"] for r in catalogue.style_distribution(spark, sf01).collect()}
    assert {r["value"]: r["rows"] for r in dq["style_distribution"]} == styles
    assert report["schema_validation"]["schema_valid"]


def test_schema_check_on_delivered_catalogue(spark, sf01):
    r = catalogue.schema_check(spark, sf01).first()
    assert r["schema_valid"] and r["missing_columns"] == [] and r["type_mismatches"] == []
    assert r["unexpected_columns"] == []


def test_mixup_mixes_with_batch_weight(spark, sf01):
    rows = batches.mixup_batches(spark, sf01).collect()
    assert rows
    scored = {(r["run_id"], r["example_id"]): r for r in evaluation.scored(spark, sf01).collect()}
    for r in rows[:20]:
        a = scored[(r["run_id"], r["example_id"])]
        b = scored[(r["run_id"], r["partner_id"])]
        xa = np.concatenate([a["style_logits"], a["artist_logits"], a["genre_logits"], [a["hidden_logit"]]])
        xb = np.concatenate([b["style_logits"], b["artist_logits"], b["genre_logits"], [b["hidden_logit"]]])
        assert 0.0 <= r["lam"] <= 1.0
        assert np.allclose(r["features"], r["lam"] * xa + (1 - r["lam"]) * xb, atol=1e-4)
        assert r["style_b"] == b["style_idx"]
    lams = {(r["epoch"], r["batch"]): r["lam"] for r in rows}
    assert all(r["lam"] == lams[(r["epoch"], r["batch"])] for r in rows)


def test_mixup_loss_has_a_total_per_batch(spark, sf01):
    rows = batches.mixup_loss(spark, sf01).collect()
    assert rows and all(r["total"] is not None and r["rows"] > 0 for r in rows)
    # The hidden-layer part again, row by row: each batch weighs its own targets by lam and its partners' by the rest.
    scored = {(r["run_id"], r["example_id"]): r for r in evaluation.scored(spark, sf01).collect()}
    parts: dict = {}
    for m in batches.mixup_batches(spark, sf01).select("run_id", "epoch", "batch", "example_id", "lam", "hidden_a", "hidden_b").collect():
        x = scored[(m["run_id"], m["example_id"])]["hidden_logit"]
        loss = [np.logaddexp(0, x) - x * m[side] for side in ("hidden_a", "hidden_b")]
        parts.setdefault((m["run_id"], m["epoch"], m["batch"]), []).append(m["lam"] * loss[0] + (1 - m["lam"]) * loss[1])
    for r in rows:
        assert abs(r["hidden"] - np.mean(parts[(r["run_id"], r["epoch"], r["batch"])])) < 1e-6


def test_tuning_marks_one_best_trial(spark, sf01):
    trials = heads.tune_heads(spark, sf01, n_trials=4, parallel=2).collect()
    assert len(trials) == 4
    best = [t for t in trials if t["best"]]
    assert len(best) == 1 and best[0]["val_loss"] == min(t["val_loss"] for t in trials)


def test_trials_are_scored_one_after_another(spark, sf01, monkeypatch):
    threads = []

    def loss(models, val):
        threads.append(threading.current_thread())
        return dict.fromkeys(("style", "artist", "genre", "hidden"), float(len(threads)))

    monkeypatch.setattr(heads, "fit_all", lambda train, setting, tasks: {})
    monkeypatch.setattr(heads, "validation_loss", loss)
    trials = heads.tune_heads(spark, sf01, n_trials=3).collect()
    assert [t["best"] for t in trials] == [True, False, False]
    assert threads == [threading.main_thread()] * 3

"""Hand-computed cases for single operators, on small frames built here (odd rows included)."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from atelier.functions.text import first_list_item, normalize_whitespace
from atelier.operators import clean, labels, losses, metrics, quality, sampling
from atelier.operators.runs import early_stop
from atelier.operators.sequence import dense_position, prefix_sums, replicate
from atelier.plans import catalogue
from atelier.sources.tables import RAW_SCHEMA

# A made-up dirty catalogue: stray spaces, a tab, NULLs, a shared hash and sizes on the bounds.
DIRTY = [
    ("Cubism/a.jpg", " ana  ruiz ", "['Cubism', 'Pop Art']", None, "h1", 800, 600, 2, "train"),
    ("Cubism/b.jpg", "ana ruiz", "['Cubism']", None, "h1", 900, 700, 1, "test"),
    ("Cubism/c.jpg", "unknown", "['Cubism']", None, "h2", 500, 500, 1, "uncertain artist"),
    ("Pop_Art/d.jpg", "bo li", "[]", None, "h2", 200, 10000, 0, "train"),
    ("Pop_Art/e.jpg", "bo li", "['Pop Art']", None, "h3", 199, 500, 1, "train"),
    ("Pop_Art/f.jpg", "bo li", "['Pop Art']", None, "h3", 500, 500, 1, "train"),
    ("Pop_Art/g.jpg", "bo li", "['Pop Art']", None, "h4", 500, 500, 1, None),
    ("h.jpg", "\tcy oh", None, None, None, 300, 300, None, "test"),
    ("i.jpg", None, "['Cubism']", None, None, 300, 300, 1, "test"),
    ("Realism/j.jpg", "cy oh", "['Realism']", None, "h5", None, 400, 1, "train"),
]


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(DIRTY, RAW_SCHEMA)


def test_silver_steps_on_dirty_catalogue(dirty):
    stages = catalogue.silver_stages(dirty)
    assert [stages[k].count() for k in ("excluded", "deduplicated", "silver")] == [8, 5, 3]
    rows = {r["filename"]: r for r in stages["silver"].collect()}
    assert set(rows) == {"Cubism/a.jpg", "Pop_Art/d.jpg", "h.jpg"}
    assert rows["Cubism/a.jpg"]["artist"] == "ana ruiz" and rows["Cubism/a.jpg"]["primary_genre"] == "Cubism"
    assert rows["Pop_Art/d.jpg"]["primary_genre"] == ""
    assert rows["h.jpg"]["style"] == "h.jpg" and rows["h.jpg"]["artist"] == " cy oh"


def test_rejects_account_for_every_dropped_row(dirty):
    rejects = catalogue.silver_rejects_frame(dirty).collect()
    reasons = sorted((r["filename"], r["reason"]) for r in rejects)
    assert reasons == [("Cubism/b.jpg", "duplicate"), ("Cubism/c.jpg", "excluded"), ("Pop_Art/e.jpg", "size"),
                       ("Pop_Art/f.jpg", "duplicate"), ("Pop_Art/g.jpg", "excluded"), ("Realism/j.jpg", "size"),
                       ("i.jpg", "duplicate")]


def test_identical_rows_keep_one_survivor(spark):
    row = ("A/x.jpg", "ann", "['a']", None, "hh", 500, 500, 1, "train")
    df = spark.createDataFrame([row] * 5, RAW_SCHEMA)
    assert catalogue.silver_frame(df).count() == 1
    rejects = catalogue.silver_rejects_frame(df).collect()
    assert len(rejects) == 4 and {r["reason"] for r in rejects} == {"duplicate"}


def test_audit_counts_on_dirty_catalogue(spark, dirty):
    nulls = {r["column"]: r["nulls"] for r in quality.null_counts(dirty, ["filename", "artist", "phash", "width",
                                                                            "height", "subset"]).collect()}
    assert nulls == {"artist": 1, "phash": 2, "width": 1, "subset": 1}
    stats = quality.duplicate_stats(dirty, "phash").first()
    assert (stats["record_count"], stats["unique_phash"], stats["duplicate_phash_count"]) == (10, 6, 4)
    prof = quality.numeric_profile(dirty, ["width"]).first()
    assert (prof["min_width"], prof["max_width"], prof["avg_width"]) == (199, 900, 467.0)
    multi = quality.count_where(dirty, {"m": F.col("genre_count") > 1}).first()["m"]
    assert multi == 1


def test_schema_diff_reports_missing_mistyped_and_extra(spark):
    df = spark.createDataFrame([("a", 1, 2)], "filename string, width bigint, extra int")
    r = quality.schema_diff(spark, df.schema, RAW_SCHEMA).first()
    assert not r["schema_valid"]
    assert r["missing_columns"] == ["artist", "description", "genre", "genre_count", "height", "phash", "subset"]
    assert [tuple(m) for m in r["type_mismatches"]] == [("width", "int", "bigint")]
    assert r["unexpected_columns"] == ["extra"]


@pytest.mark.parametrize("text,expected", [
    ("[  'Naive' ]", " Naive"), ("['Trompe l'oeil']", "Trompe loeil"), ("['a', 'b']", "a"), ("[]", ""),
    (None, None), ("no list", "no list"), ("[' x ']", "x"), ("['a\n', 'b']", "a\n")])
def test_first_list_item(spark, text, expected):
    got = spark.createDataFrame([(text,)], "g string").select(first_list_item("g")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("\tAb  Cd", " Ab Cd"), ("  Ab  Cd ", "Ab Cd"), ("Ab  Cd", "Ab  Cd"), ("É\n\nx", "É x"), (None, None)])
def test_normalize_whitespace(spark, text, expected):
    got = spark.createDataFrame([(text,)], "a string").select(normalize_whitespace("a")).first()[0]
    assert got == expected


def test_distinct_counts_and_null(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "v string")
    r = df.agg(quality.count_distinct_values("v", False).alias("x"),
               quality.count_distinct_values("v", True).alias("y")).first()
    assert (r["x"], r["y"]) == (1, 2)


def test_frequent_vocabulary_and_encoding(spark):
    df = spark.createDataFrame([("b",)] * 10 + [("a",)] * 10 + [("c",)] * 9, "artist string")
    vocab = labels.frequent_vocabulary(df, "artist", 10)
    assert sorted(tuple(r) for r in vocab.collect()) == [("a", 0), ("b", 1)]
    enc = labels.encode_labels(df.distinct(), "artist", vocab, "idx")
    assert dict(tuple(r) for r in enc.collect()) == {"a": 0, "b": 1, "c": -1}


def test_vocabulary_puts_null_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a",)], "g string")
    assert [tuple(r) for r in labels.build_vocabulary(df, "g").orderBy("idx").collect()] == [
        (None, 0), ("B", 1), ("a", 2), ("b", 3)]


def test_remainder_is_except_distinct(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert [tuple(r) for r in sampling.remainder(a, b).collect()] == [(1,)]


def test_cap_keeps_min_n_cap_and_small_classes_whole(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"),
                                  F.when(F.col("id") < 970, "big").otherwise("small").alias("c"))
    counts = {r["c"]: r["count"] for r in sampling.cap_per_class(df, "c", "k", cap=50).groupBy("c").count().collect()}
    assert counts == {"big": 50, "small": 30}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = catalogue.load_raw(spark, os.path.join(data_root, "sf0.01"))
    a = catalogue.gold_frames(catalogue.silver_frame(raw))[0]
    b = catalogue.gold_frames(catalogue.silver_frame(raw.repartition(7, "artist")))[0]
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_dense_position_matches_sorting(spark):
    rows = [(int(g), int(k)) for g, k in zip(np.random.default_rng(3).integers(0, 3, 500),
                                        np.random.default_rng(4).permutation(500))]
    df = spark.createDataFrame(rows, "g long, k long")
    got = {(r["g"], r["k"]): r["position"] for r in dense_position(df, ["g"], ["k"], num_partitions=5).collect()}
    for g in range(3):
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


def test_prefix_sums_match_running_totals(spark):
    rows = [(i % 2, i, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, o long, v double")
    got = {(r["g"], r["o"]): r["before_v"] for r in prefix_sums(df, ["g"], ["o"], ["v"], num_partitions=6).collect()}
    for g in (0, 1):
        running = 0.0
        for g2, o, v in rows:
            if g2 == g:
                assert got[(g, o)] == running
                running += v


def test_replicate_emits_copies(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25)], "k string, n long")
    counts = {r["k"]: r["count"] for r in replicate(df, "n", chunk=10).groupBy("k").count().collect()}
    assert counts == {"a": 3, "c": 25}


def test_accuracy_f1_and_auc(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 2), (2, 2)], "label int, prediction int")
    df = df.withColumn("g", F.lit(1))
    acc = metrics.accuracy(df, ["g"]).first()["accuracy"]
    f1 = metrics.weighted_f1(metrics.per_class(metrics.confusion(df, ["g"]), ["g"]), ["g"]).first()["f1"]
    assert round(acc, 6) == 0.666667 and round(f1, 6) == 0.677778
    s = spark.createDataFrame([(1, 1.0, 0.9), (1, 1.0, 0.5), (1, 0.0, 0.5), (1, 0.0, 0.1)], "g int, t double, s double")
    assert metrics.roc_auc(s, ["g"], "t", "s").first()["auc"] == 0.875
    assert metrics.roc_auc(s.where("t = 1"), ["g"], "t", "s").first()["auc"] is None


def test_losses(spark):
    df = spark.createDataFrame([([2.0, 1.0, 0.0], 0, 0.0, 1.0)], "l array<float>, y int, x float, t float")
    r = df.select(losses.smoothed_cross_entropy("l", "y").alias("ce"),
                  losses.binary_cross_entropy("x", "t").alias("bce")).first()
    assert round(r["ce"], 6) == 0.507606 and round(r["bce"], 6) == 0.693147
    masks = spark.createDataFrame([([0.0] * 4, bytearray([255, 255, 0, 0])), ([0.0] * 4, bytearray(4))],
                                  "x array<float>, m binary")
    t = losses.mask_targets("m")
    per = masks.select((losses.pixel_bce_sum("x", t) / 4 + 1 - losses.dice("x", t)).alias("v")).collect()
    assert [round(p["v"], 6) for p in per] == [1.193147, 1.693147]


def test_mask_threshold(spark):
    df = spark.createDataFrame([(bytearray([127, 128, 0, 255]),)], "m binary")
    assert df.select(losses.mask_targets("m")).first()[0] == [0.0, 1.0, 0.0, 1.0]


def test_early_stop_example(spark):
    df = spark.createDataFrame([(1, e, v) for e, v in zip(range(1, 6), [1.0, .8, .8, .9, .5])],
                               "run_id long, epoch int, loss double")
    r = early_stop(df, patience=2).first()
    assert (r["best_epoch"], r["best_loss"], r["stop_epoch"], r["epochs_seen"]) == (2, 0.8, 4, 4)


def test_early_stop_with_null_losses(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 1, None), (1, 2, 1.0)], "run_id long, epoch int, loss double")
    r = early_stop(df, patience=2).first()
    assert (r["best_epoch"], r["stop_epoch"], r["epochs_seen"]) == (None, 1, 2)


def test_ranges_and_exclusion_columns(spark, dirty):
    kept = clean.filter_ranges(dirty, catalogue.SIZE_BOUNDS)
    assert kept.where(F.col("width").isNull() | F.col("height").isNull()).count() == 0
    assert kept.count() == 8
    assert dirty.where(clean.excluded_rows()).count() == 2


def test_metrics_agree_with_spark_ml(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    from atelier.plans import evaluation
    rows = evaluation.with_predictions(evaluation.scored(spark, sf01)).where(F.col("split") == "test")
    run = rows.agg(F.min("run_id")).first()[0]
    rows = rows.where(F.col("run_id") == run)
    mine = evaluation.test_metrics_frame(spark, sf01).where(F.col("run_id") == run).first()
    ml = rows.select(F.col("style_idx").cast("double").alias("label"), F.col("style_pred").cast("double").alias("prediction"))
    f1 = MulticlassClassificationEvaluator(metricName="weightedFMeasure").evaluate(ml)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(ml)
    assert math.isclose(f1, mine["style_f1"], rel_tol=1e-9) and math.isclose(acc, mine["style_accuracy"], rel_tol=1e-9)
    bin_ = rows.select(F.col("hidden_target").cast("double").alias("label"),
                       F.col("hidden_probability").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(bin_)
    assert math.isclose(auc, mine["hidden_auc"], rel_tol=1e-9)


@pytest.mark.parametrize("cap", [1, 200, 750, 2000])
def test_cap_matches_brute_force(spark, cap):
    from atelier.functions.hashing import uniform
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"),
                                  (F.col("id") % 4).cast("string").alias("c"))
    df = df.unionByName(spark.createDataFrame([("x", None)], "k string, c string"))
    got = sorted(tuple(r) for r in sampling.cap_per_class(df, "c", "k", cap=cap).collect())
    draws = df.withColumn("u", uniform(42, "cap", "k")).collect()
    want = []
    for c in {r["c"] for r in draws}:
        members = sorted((r for r in draws if r["c"] == c), key=lambda r: (r["u"], r["k"]))[:cap]
        want += [(r["k"], r["c"]) for r in members]
    assert got == sorted(want)


def test_split_and_tagged_union(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    counts = {r["split"]: r["count"] for r in sampling.stratified_split(df, "k").groupBy("split").count().collect()}
    assert abs(counts["train"] / 20000 - 0.8) < 0.02 and abs(counts["val"] / 20000 - 0.1) < 0.01
    tagged = sampling.union_tagged({"a": df.limit(3), "b": df.limit(2)})
    assert sorted((r["split"], r["count"]) for r in tagged.groupBy("split").count().collect()) == [("a", 3), ("b", 2)]


def test_stratified_sample_per_class_fractions(spark):
    df = spark.range(30000).select(F.col("id").cast("string").alias("k"),
                                   F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b")
                                   .otherwise(None).alias("c"))
    kept = sampling.stratified_sample(df, "c", {"a": 0.5, "b": 0.1, None: 1.0}, "k")
    counts = {r["c"]: r["count"] for r in kept.groupBy("c").count().collect()}
    n = 10000
    assert abs(counts["a"] - 0.5 * n) < 4 * (n * 0.25) ** 0.5 + 1
    assert abs(counts["b"] - 0.1 * n) < 4 * (n * 0.09) ** 0.5 + 1
    assert counts[None] == n
    again = sampling.stratified_sample(df.repartition(5), "c", {"a": 0.5, "b": 0.1, None: 1.0}, "k")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, again.collect()))


def test_exact_split_cuts_each_class_at_its_share(spark):
    df = spark.range(1003).select(F.col("id").cast("string").alias("k"),
                                  (F.col("id") % 3).cast("string").alias("c"))
    out = sampling.stratified_split(df, "k", by="c", exact=True)
    counts = {(r["c"], r["split"]): r["count"] for r in out.groupBy("c", "split").count().collect()}
    for c, n in (("0", 335), ("1", 334), ("2", 334)):
        assert counts[(c, "train")] == int(n * 0.8)
        assert counts[(c, "val")] == int(n * 0.9) - int(n * 0.8)
        assert counts[(c, "test")] == n - int(n * 0.9)
    assert out.count() == 1003

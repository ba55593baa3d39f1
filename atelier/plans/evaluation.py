"""Predictions, metrics and losses over scored synthetic examples.

Every job starts from ``scored_examples`` with repeated (run_id, example_id)
rows removed. Class tasks are reshaped to one long table of (task, label,
prediction) so that a single group-by serves all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.arrays import argmax, sigmoid, sigmoid_array
from atelier.operators import labels, losses, metrics
from atelier.plans import catalogue
from atelier.sources import storage
from atelier.sources.tables import read_table

CLASS_TASKS = ("style", "artist", "genre")
LOSS_WEIGHTS = {"style": 1.0, "artist": 1.0, "genre": 1.0, "hidden": 2.0, "heatmap": 3.0}
SMOOTHING = 0.1
DETECTION_THRESHOLD = 0.5


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored examples, one row per (run_id, example_id).

    Repeated rows are exact copies, so ``split`` joins the dedup key: a later
    filter on the split then passes below the deduplication into the scan.
    """
    return read_table(spark, tables_dir, "scored_examples").dropDuplicates(["run_id", "example_id", "split"])


def with_predictions(df: DataFrame) -> DataFrame:
    """Add argmax class predictions, the hidden probability and the strict detection flag."""
    return df.withColumns({
        "style_pred": argmax("style_logits"),
        "artist_pred": argmax("artist_logits"),
        "genre_pred": argmax("genre_logits"),
        "hidden_probability": sigmoid("hidden_logit"),
    }).withColumn("hidden_detected", F.col("hidden_probability") > F.lit(DETECTION_THRESHOLD))


def class_long(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (row, class task) with ``label`` and ``prediction``; unknown (-1) labels left out."""
    tasks = F.array(*[F.struct(F.lit(t).alias("task"), F.col(f"{t}_idx").alias("label"),
                               F.col(f"{t}_pred").alias("prediction")) for t in CLASS_TASKS])
    return (df.select(*keys, F.explode(tasks).alias("_t")).select(*keys, "_t.*")
            .where(F.col("label") != -1))


def predict_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class predictions and the hidden-painting decision per scored example."""
    return with_predictions(scored(spark, tables_dir)).select(
        "run_id", "example_id", "style_pred", "artist_pred", "genre_pred", "hidden_probability",
        "hidden_detected")


def heatmap_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pixel bleed probabilities and their maximum."""
    df = scored(spark, tables_dir).withColumn("heatmap", sigmoid_array("heatmap_logits"))
    return df.select("run_id", "example_id", "heatmap",
                     F.array_max("heatmap").cast("double").alias("max_probability"))


def mask_binarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0/1 float target grid of each example's bleed mask."""
    df = scored(spark, tables_dir).withColumn("mask_target", losses.mask_targets("mask"))
    return df.select("run_id", "example_id", "mask_target",
                     F.aggregate("mask_target", F.lit(0), lambda acc, v: acc + v.cast("int"))
                     .alias("positive_pixels"))



def prediction_records_frame(predictions: DataFrame, vocab: DataFrame) -> DataFrame:
    """Readable records: class names from ``(kind, value, idx)`` vocabularies, 'unknown' when missing.

    Style and genre names show underscores as spaces; artist names are kept as stored.
    """
    out = predictions
    for kind, spaced in (("style", True), ("artist", False), ("genre", True)):
        v = vocab.where(F.col("kind") == kind).select("value", "idx")
        out = labels.decode_labels(out, f"{kind}_pred", v, kind, underscores_to_spaces=spaced)
    return out.select("run_id", "example_id", "style", "artist", "genre", "hidden_detected",
                      F.round("hidden_probability", 4).alias("hidden_confidence"))


def prediction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction records of every scored example, named with the Gold vocabularies.

    The vocabularies are published first. Spark then knows their size and need
    not shuffle the examples by class when that is small.
    """
    path = storage.publish_parquet(catalogue.gold_vocabularies(spark, tables_dir), f"{storage.output_root(spark)}/vocabularies")
    return prediction_records_frame(with_predictions(scored(spark, tables_dir)), spark.read.parquet(path))


def accuracy_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of every task per run and split."""
    df = with_predictions(scored(spark, tables_dir))
    classes = class_long(df, ["run_id", "split"])
    hidden = df.select("run_id", "split", F.lit("hidden").alias("task"),
                       F.col("hidden_target").cast("double").alias("label"),
                       F.col("hidden_detected").cast("double").alias("prediction"))
    rows = classes.select("run_id", "split", "task", F.col("label").cast("double"),
                          F.col("prediction").cast("double")).unionByName(hidden)
    return metrics.accuracy(rows, ["run_id", "split", "task"])


def _test_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_predictions(scored(spark, tables_dir)).where(F.col("split") == "test")
    return class_long(df, ["run_id"])


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, prediction) pair counts per run and class task on the test split."""
    return metrics.confusion(_test_classes(spark, tables_dir), ["run_id", "task"])


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, tp, fp, fn and F1 per run, class task and class on the test split."""
    conf = metrics.confusion(_test_classes(spark, tables_dir), ["run_id", "task"])
    return metrics.per_class(conf, ["run_id", "task"])


def test_metrics_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run: accuracy and weighted F1 per class task, hidden accuracy and AUC."""
    df = with_predictions(scored(spark, tables_dir)).where(F.col("split") == "test")
    classes = class_long(df, ["run_id"])
    acc = metrics.accuracy(classes, ["run_id", "task"])
    f1 = metrics.weighted_f1(metrics.per_class(metrics.confusion(classes, ["run_id", "task"]),
                                               ["run_id", "task"]), ["run_id", "task"])
    per_task = acc.join(f1, ["run_id", "task"], "left")
    wide = per_task.groupBy("run_id").pivot("task", list(CLASS_TASKS)).agg(
        F.first("accuracy").alias("accuracy"), F.first("f1").alias("f1"))
    hidden_acc = df.groupBy("run_id").agg(
        F.avg((F.col("hidden_detected").cast("double") == F.col("hidden_target").cast("double"))
              .cast("double")).alias("hidden_accuracy"))
    auc = metrics.roc_auc(df, ["run_id"], "hidden_target", "hidden_probability").withColumnRenamed(
        "auc", "hidden_auc")
    out = hidden_acc.join(wide, "run_id", "left").join(auc, "run_id", "left")
    cols = []
    for t in CLASS_TASKS:
        cols += [F.col(f"{t}_accuracy").cast("double").alias(f"{t}_accuracy"),
                 F.col(f"{t}_f1").cast("double").alias(f"{t}_f1")]
    return out.select("run_id", *cols, "hidden_accuracy", F.col("hidden_auc").cast("double"))


def evaluate_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split metrics per run, saved as one JSON document per run and read back."""
    out = test_metrics_frame(spark, tables_dir)
    path = f"{storage.output_root(spark)}/metrics/v={storage.new_run_id()}"
    out.write.mode("errorifexists").partitionBy("run_id").json(path)
    back = spark.read.schema(out.schema).json(path)
    return back.select(*[F.col(c).cast(out.schema[c].dataType) for c in out.columns])


def class_losses(df: DataFrame, group: list[str], smoothing: float = SMOOTHING) -> DataFrame:
    """Label-smoothed cross-entropy per group and class task; labels of -1 are ignored."""
    tasks = F.array(*[F.struct(F.lit(t).alias("task"), F.col(f"{t}_idx").alias("label"),
                               F.col(f"{t}_logits").alias("logits")) for t in CLASS_TASKS])
    long = df.select(*group, F.explode(tasks).alias("_t")).select(*group, "_t.*")
    used = F.col("label") != -1
    row_loss = losses.smoothed_cross_entropy("logits", "label", smoothing)
    return long.groupBy(*group, "task").agg(
        F.count_if(used).cast("bigint").alias("rows"),
        F.avg(F.when(used, row_loss)).alias("loss"))


def classification_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-smoothed cross-entropy of style, artist and genre per run and split."""
    return class_losses(scored(spark, tables_dir), ["run_id", "split"])


def hidden_losses(df: DataFrame, group: list[str]) -> DataFrame:
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(losses.binary_cross_entropy("hidden_logit", "hidden_target")).alias("loss"))


def hidden_bce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary cross-entropy of the hidden logit per run and split."""
    return hidden_losses(scored(spark, tables_dir), ["run_id", "split"])


def heatmap_terms() -> dict[str, Column]:
    """What each example adds to the heatmap loss: pixel BCE, pixels and Dice coefficient."""
    t = losses.mask_targets("mask")
    return {"_bce": losses.pixel_bce_sum("heatmap_logits", t), "_px": F.size("heatmap_logits"), "_dice": losses.dice("heatmap_logits", t)}


def heatmap_loss() -> Column:
    """Mean pixel BCE over all pixels plus one minus the mean per-image Dice, from ``heatmap_terms``."""
    return F.try_divide(F.sum("_bce"), F.sum("_px").cast("double")) + (F.lit(1.0) - F.avg("_dice"))


def heatmap_losses(df: DataFrame, group: list[str]) -> DataFrame:
    """The heatmap loss of each group."""
    per_row = df.select(*group, *[c.alias(name) for name, c in heatmap_terms().items()])
    return per_row.groupBy(*group).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), heatmap_loss().alias("loss"))


def heatmap_dice_bce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap loss (pixel BCE plus per-image Dice loss) per run and split."""
    return heatmap_losses(scored(spark, tables_dir), ["run_id", "split"])


def multitask_frame(df: DataFrame, group: list[str]) -> DataFrame:
    """The five task losses and their weighted total per group, in one pass; a NULL component adds 0."""
    row = {t: F.when(F.col(f"{t}_idx") != -1, losses.smoothed_cross_entropy(f"{t}_logits", f"{t}_idx", SMOOTHING)) for t in CLASS_TASKS}
    row["hidden"] = losses.binary_cross_entropy("hidden_logit", "hidden_target")
    per_row = df.select(*group, *[c.alias(name) for name, c in (row | heatmap_terms()).items()])
    out = per_row.groupBy(*group).agg(*[F.avg(name).alias(name) for name in row], heatmap_loss().alias("heatmap"))
    total = None
    for name, w in LOSS_WEIGHTS.items():
        term = F.lit(w) * F.coalesce(F.col(name), F.lit(0.0))
        total = term if total is None else total + term
    return out.select(*group, *[F.col(n).cast("double").alias(n) for n in LOSS_WEIGHTS], total.alias("total"))


def multitask_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted multi-task loss per run and split."""
    return multitask_frame(scored(spark, tables_dir), ["run_id", "split"])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_DEDUP = "SELECT DISTINCT ON (run_id, example_id) * FROM scored_examples"
_PRED = f"""
SELECT *, (list_position(style_logits, list_max(style_logits)) - 1)::INTEGER AS style_pred,
       (list_position(artist_logits, list_max(artist_logits)) - 1)::INTEGER AS artist_pred,
       (list_position(genre_logits, list_max(genre_logits)) - 1)::INTEGER AS genre_pred,
       1.0 / (1.0 + exp(-hidden_logit::DOUBLE)) AS hidden_probability,
       1.0 / (1.0 + exp(-hidden_logit::DOUBLE)) > 0.5 AS hidden_detected
FROM ({_DEDUP})"""
_CLASS_LONG = " UNION ALL ".join(
    f"SELECT run_id, split, '{t}' AS task, {t}_idx AS label, {t}_pred AS prediction FROM p WHERE {t}_idx <> -1"
    for t in CLASS_TASKS)
_MASK_T = ("list_transform(range(octet_length(mask)), "
           "lambda i: CASE WHEN ('0x' || substr(hex(mask), 2 * i + 1, 2))::INTEGER / 255.0 > 0.5 "
           "THEN 1.0 ELSE 0.0 END::FLOAT)")

PREDICT_CLASSES_SQL = f"""
SELECT run_id, example_id, style_pred, artist_pred, genre_pred, hidden_probability, hidden_detected
FROM ({_PRED})"""

HEATMAP_PROBABILITIES_SQL = f"""
SELECT run_id, example_id, h AS heatmap, list_max(h)::DOUBLE AS max_probability FROM (
  SELECT run_id, example_id,
         list_transform(heatmap_logits, lambda x: (1.0 / (1.0 + exp(-x::DOUBLE)))::FLOAT) AS h
  FROM ({_DEDUP}))"""

MASK_BINARIZE_SQL = f"""
SELECT run_id, example_id, t AS mask_target, list_sum(list_transform(t, lambda v: v::INTEGER))::INTEGER
       AS positive_pixels
FROM (SELECT run_id, example_id, {_MASK_T} AS t FROM ({_DEDUP}))"""

ACCURACY_BY_SPLIT_SQL = f"""
WITH p AS ({_PRED}),
l AS (SELECT run_id, split, task, label::DOUBLE AS label, prediction::DOUBLE AS prediction FROM ({_CLASS_LONG})
      UNION ALL SELECT run_id, split, 'hidden', hidden_target::DOUBLE,
                       CASE WHEN hidden_detected THEN 1.0 ELSE 0.0 END FROM p)
SELECT run_id, split, task, count(*)::BIGINT AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END)
       AS accuracy FROM l GROUP BY ALL"""

CONFUSION_COUNTS_SQL = f"""
WITH p AS ({_PRED}), l AS ({_CLASS_LONG})
SELECT run_id, task, label, prediction, count(*)::BIGINT AS rows FROM l WHERE split = 'test' GROUP BY ALL"""

PER_CLASS_METRICS_SQL = f"""
WITH p AS ({_PRED}), l AS (SELECT * FROM ({_CLASS_LONG}) WHERE split = 'test'),
c AS (SELECT run_id, task, label AS class FROM l UNION SELECT run_id, task, prediction FROM l),
m AS (SELECT c.run_id, c.task, c.class,
        (SELECT count(*) FROM l WHERE l.run_id = c.run_id AND l.task = c.task AND l.label = c.class)::BIGINT
          AS support,
        (SELECT count(*) FROM l WHERE l.run_id = c.run_id AND l.task = c.task AND l.label = c.class
           AND l.prediction = c.class)::BIGINT AS tp,
        (SELECT count(*) FROM l WHERE l.run_id = c.run_id AND l.task = c.task AND l.prediction = c.class
           AND l.label <> c.class)::BIGINT AS fp
      FROM c)
SELECT run_id, task, class, support, tp, fp, support - tp AS fn,
       CASE WHEN 2 * tp + fp + support - tp > 0 THEN 2.0 * tp / (2 * tp + fp + support - tp) ELSE 0.0 END AS f1
FROM m"""

EVALUATE_TEST_METRICS_SQL = f"""
WITH p AS (SELECT * FROM ({_PRED}) WHERE split = 'test'),
l AS ({_CLASS_LONG}),
pc AS ({PER_CLASS_METRICS_SQL}),
f AS (SELECT run_id, task, sum(f1 * support) / sum(support) AS f1 FROM pc GROUP BY ALL),
a AS (SELECT run_id, task, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS acc FROM l GROUP BY ALL),
sc AS (SELECT run_id, hidden_probability AS s, count(*) FILTER (WHERE hidden_target = 1)::DOUBLE AS pos,
              count(*) FILTER (WHERE hidden_target = 0)::DOUBLE AS neg FROM p GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY s
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc),
auc AS (SELECT run_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                  THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS hidden_auc FROM cum GROUP BY ALL),
h AS (SELECT run_id, avg(CASE WHEN (CASE WHEN hidden_detected THEN 1.0 ELSE 0.0 END) = hidden_target
                  THEN 1.0 ELSE 0.0 END) AS hidden_accuracy FROM p GROUP BY ALL)
SELECT h.run_id,
       (SELECT acc FROM a WHERE a.run_id = h.run_id AND task = 'style') AS style_accuracy,
       (SELECT f1 FROM f WHERE f.run_id = h.run_id AND task = 'style') AS style_f1,
       (SELECT acc FROM a WHERE a.run_id = h.run_id AND task = 'artist') AS artist_accuracy,
       (SELECT f1 FROM f WHERE f.run_id = h.run_id AND task = 'artist') AS artist_f1,
       (SELECT acc FROM a WHERE a.run_id = h.run_id AND task = 'genre') AS genre_accuracy,
       (SELECT f1 FROM f WHERE f.run_id = h.run_id AND task = 'genre') AS genre_f1,
       h.hidden_accuracy, auc.hidden_auc
FROM h LEFT JOIN auc USING (run_id)"""

_CE = """(-(0.9) * (l[label + 1] - lse) - (0.1 / len(l)) * list_sum(list_transform(l, lambda x: x - lse)))"""

CLASSIFICATION_CROSS_ENTROPY_SQL = " UNION ALL ".join(f"""
SELECT run_id, split, '{t}' AS task, count(*) FILTER (WHERE label <> -1)::BIGINT AS rows,
       avg(CASE WHEN label <> -1 THEN {_CE} END) AS loss
FROM (SELECT run_id, split, {t}_idx AS label, {t}_logits AS l,
             list_max({t}_logits) + ln(list_sum(list_transform({t}_logits,
                 lambda x: exp(x - list_max({t}_logits))))) AS lse
      FROM ({_DEDUP})) GROUP BY ALL""" for t in CLASS_TASKS)

_BCE = "(greatest(x, 0) - x * y + ln(1 + exp(-abs(x))))"

HIDDEN_BCE_SQL = f"""
SELECT run_id, split, count(*)::BIGINT AS rows, avg({_BCE}) AS loss
FROM (SELECT run_id, split, hidden_logit::DOUBLE AS x, hidden_target::DOUBLE AS y FROM ({_DEDUP})) GROUP BY ALL"""

HEATMAP_DICE_BCE_SQL = f"""
WITH r AS (SELECT run_id, split, heatmap_logits AS x, {_MASK_T} AS t FROM ({_DEDUP})),
q AS (SELECT run_id, split,
        list_sum(list_transform(range(len(x)), lambda i: greatest(x[i + 1], 0) - x[i + 1] * t[i + 1]
                 + ln(1 + exp(-abs(x[i + 1]::DOUBLE))))) AS bce, len(x) AS px,
        2 * list_sum(list_transform(range(len(x)), lambda i: t[i + 1] / (1 + exp(-x[i + 1]::DOUBLE))))
          / (list_sum(list_transform(x, lambda v: 1 / (1 + exp(-v::DOUBLE)))) + list_sum(t) + 1e-6) AS dice
      FROM r)
SELECT run_id, split, count(*)::BIGINT AS rows, sum(bce) / sum(px) + (1 - avg(dice)) AS loss FROM q GROUP BY ALL"""

MULTITASK_LOSS_SQL = f"""
WITH c AS ({CLASSIFICATION_CROSS_ENTROPY_SQL}), h AS ({HIDDEN_BCE_SQL}), m AS ({HEATMAP_DICE_BCE_SQL}),
w AS (SELECT h.run_id, h.split,
  (SELECT loss FROM c WHERE c.run_id = h.run_id AND c.split = h.split AND task = 'style') AS style,
  (SELECT loss FROM c WHERE c.run_id = h.run_id AND c.split = h.split AND task = 'artist') AS artist,
  (SELECT loss FROM c WHERE c.run_id = h.run_id AND c.split = h.split AND task = 'genre') AS genre,
  h.loss AS hidden, m.loss AS heatmap
FROM h JOIN m USING (run_id, split))
SELECT *, coalesce(style, 0) + coalesce(artist, 0) + coalesce(genre, 0) + 2 * coalesce(hidden, 0)
    + 3 * coalesce(heatmap, 0) AS total FROM w"""

PREDICTION_RECORDS_SQL_TEMPLATE = """
WITH p AS ({pred}), v AS ({vocab})
SELECT p.run_id, p.example_id,
       coalesce(replace(vs.value, '_', ' '), 'unknown') AS style,
       coalesce(va.value, 'unknown') AS artist,
       coalesce(replace(vg.value, '_', ' '), 'unknown') AS genre,
       p.hidden_detected, round(p.hidden_probability, 4) AS hidden_confidence
FROM p
LEFT JOIN v vs ON vs.kind = 'style' AND vs.idx = p.style_pred
LEFT JOIN v va ON va.kind = 'artist' AND va.idx = p.artist_pred
LEFT JOIN v vg ON vg.kind = 'genre' AND vg.idx = p.genre_pred"""


def _prediction_records_sql() -> str:
    return PREDICTION_RECORDS_SQL_TEMPLATE.format(pred=_PRED, vocab=catalogue.GOLD_VOCABULARIES_SQL)


PREDICTION_RECORDS_SQL = _prediction_records_sql()

"""Reports for people who review models and labels: hidden-painting detection by opacity, and doubtful style labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import losses
from atelier.plans import evaluation


def detection_by_opacity(examples: DataFrame) -> DataFrame:
    """Detection and location of hidden paintings, by run, target and opacity of the paint above.

    ``examples`` has one row per run and example, with ``hidden_detected`` and
    ``hidden_probability``. Opacity is rounded down to steps of 0.05 by its
    decimal value, so 0.65 stays 0.65. Plain images have none; those detected
    are false alarms. ``overlap`` is NULL where no pixel is predicted or true.
    """
    opacity = F.floor(F.col("alpha").cast("string").cast("decimal(30,20)") * 20).cast("double") / 20
    # 2 for a predicted pixel and 1 for a true one.
    pixels = F.zip_with("heatmap_logits", losses.mask_targets("mask"),
                        lambda x, t: F.when(x > 0, 2).otherwise(0) + F.when(t > 0, 1).otherwise(0))
    counted = lambda kind: F.sum(F.size(F.filter("pixels", lambda p: p == kind))).cast("bigint")
    grouped = (examples.select("run_id", "hidden_target", opacity.alias("opacity"), "hidden_detected", "hidden_probability", pixels.alias("pixels"))
               .groupBy("run_id", "hidden_target", "opacity").agg(
                   F.count(F.lit(1)).alias("examples"), F.count_if("hidden_detected").alias("detected"),
                   F.avg("hidden_probability").alias("mean_confidence"),
                   counted(3).alias("hit_pixels"), counted(2).alias("extra_pixels"), counted(1).alias("missed_pixels")))
    union = F.col("hit_pixels") + F.col("extra_pixels") + F.col("missed_pixels")
    return grouped.withColumn("overlap", F.when(union > 0, F.col("hit_pixels") / union))


def hidden_detection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each model finds hidden paintings in test examples as the paint above gets more opaque."""
    test = evaluation.scored(spark, tables_dir).where(F.col("split") == "test")
    return detection_by_opacity(evaluation.with_predictions(test))


def contradicted_labels(examples: DataFrame) -> DataFrame:
    """Examples that the models, taken together, put in another style than their label.

    ``examples`` has one row per run and example. Probabilities are averaged
    over runs. A style's bar is its mean probability among examples labelled
    with it. A label is doubtful if another style reaches its own bar and is
    more probable than the label; the most probable of these is suggested.
    """
    key = ["example_id", "top_source", "style_idx"]
    top = F.array_max("style_logits").cast("double")
    odds = F.transform("style_logits", lambda x: F.exp(x.cast("double") - top))
    per_run = examples.select(*key, odds.alias("odds")).select(
        *key, F.aggregate("odds", F.lit(0.0), lambda a, x: a + x).alias("all"), F.posexplode("odds").alias("class", "part"))
    p = per_run.groupBy(*key, "class").agg(F.avg(F.col("part") / F.col("all")).alias("p"), F.count(F.lit(1)).alias("runs"))
    bars = p.where(F.col("class") == F.col("style_idx")).groupBy("class").agg(F.avg("p").alias("bar"))
    labelled = F.col("class") == F.col("style_idx")
    best = F.max(F.when(~labelled & (F.col("p") >= F.col("bar")), F.struct("p", (-F.col("class")).alias("last"))))
    return (p.join(bars, "class", "left").groupBy(*key)
            .agg(best.alias("best"), F.max(F.when(labelled, F.col("p"))).alias("label_p"), F.max("runs").alias("runs"))
            .where(F.col("best.p") > F.col("label_p"))
            .select(*key, (-F.col("best.last")).alias("suggested_idx"), "label_p", F.col("best.p").alias("suggested_p"), "runs"))


def style_label_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation and test examples whose style label curators should look at."""
    return contradicted_labels(evaluation.scored(spark, tables_dir).where(F.col("split").isin("val", "test")))


HIDDEN_DETECTION_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (run_id, example_id) *, 1 / (1 + exp(-hidden_logit::DOUBLE)) AS p
           FROM scored_examples WHERE split = 'test'),
x AS (SELECT run_id, example_id, unnest(heatmap_logits) > 0 AS predicted, unnest(range(1, len(heatmap_logits) + 1)) AS i, hex(mask) AS m FROM e),
c AS (SELECT run_id, example_id, count(*) FILTER (predicted AND bled) AS hit, count(*) FILTER (predicted AND NOT bled) AS extra,
             count(*) FILTER (NOT predicted AND bled) AS missed
      FROM (SELECT *, m[2 * i - 1] >= '8' AS bled FROM x) GROUP BY ALL)
SELECT run_id, hidden_target, floor(alpha::VARCHAR::DECIMAL(30, 20) * 20)::DOUBLE / 20 AS opacity, count(*) AS examples,
       count(*) FILTER (p > 0.5) AS detected, avg(p) AS mean_confidence, sum(hit)::BIGINT AS hit_pixels,
       sum(extra)::BIGINT AS extra_pixels, sum(missed)::BIGINT AS missed_pixels,
       sum(hit) / nullif(sum(hit + extra + missed), 0) AS overlap
FROM e JOIN c USING (run_id, example_id) GROUP BY 1, 2, 3"""

STYLE_LABEL_REVIEW_SQL = """
WITH e AS (SELECT DISTINCT ON (run_id, example_id) * FROM scored_examples WHERE split IN ('val', 'test')),
x AS (SELECT run_id, example_id, top_source, style_idx, unnest(style_logits)::DOUBLE - list_max(style_logits) AS z,
             unnest(range(len(style_logits)))::INTEGER AS class FROM e),
r AS (SELECT *, exp(z) / sum(exp(z)) OVER (PARTITION BY run_id, example_id) AS q FROM x),
p AS (SELECT example_id, top_source, style_idx, class, avg(q) AS p, count(*) AS runs FROM r GROUP BY ALL),
bars AS (SELECT class, avg(p) AS bar FROM p WHERE class = style_idx GROUP BY class),
own AS (SELECT example_id, top_source, style_idx, p AS label_p FROM p WHERE class = style_idx)
SELECT p.example_id, p.top_source, p.style_idx, p.class AS suggested_idx, label_p, p.p AS suggested_p, runs
FROM p JOIN bars USING (class) JOIN own ON p.example_id = own.example_id AND p.style_idx = own.style_idx
  AND p.top_source IS NOT DISTINCT FROM own.top_source
WHERE p.class <> p.style_idx AND p.p >= bar AND p.p > label_p
QUALIFY row_number() OVER (PARTITION BY p.example_id, p.top_source, p.style_idx ORDER BY p.p DESC, p.class) = 1"""

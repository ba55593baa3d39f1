"""Classification and detection metrics as aggregations over scored rows.

Inputs are long tables with one row per (group..., task, row) holding a label
and a prediction. Everything reduces through map-side combined group-bys; the
only ordered computation (ROC AUC) runs on distinct scores through
``prefix_sums``, never as a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.sequence import prefix_sums


def accuracy(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Rows and share of rows whose prediction equals the label, per group."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((F.col(label).cast("double") == F.col(pred).cast("double")).cast("double")).alias("accuracy"))


def confusion(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """How often each (label, prediction) pair occurs per group."""
    return df.groupBy(*group, F.col(label).alias("label"), F.col(pred).alias("prediction")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def per_class(confusion_counts: DataFrame, group: list[str]) -> DataFrame:
    """Support, tp, fp, fn and F1 per class that occurs as a label or a prediction.

    Both sides come from the confusion counts, which hold at most one row per
    occurring (label, prediction) pair, so this is cheap at any row count.
    """
    c = confusion_counts
    as_label = c.groupBy(*group, F.col("label").alias("class")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp"))
    as_pred = c.groupBy(*group, F.col("prediction").alias("class")).agg(
        F.sum(F.when(F.col("label") != F.col("prediction"), F.col("rows")).otherwise(0)).alias("fp"))
    joined = as_label.join(as_pred, on=[*group, "class"], how="full")
    support = F.coalesce(F.col("support"), F.lit(0)).cast("bigint")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("bigint")
    out = joined.select(*group, "class", support.alias("support"), tp.alias("tp"), fp.alias("fp"),
                        (support - tp).alias("fn"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return out.withColumn("f1", F.when(denom > 0, 2.0 * F.col("tp") / denom).otherwise(F.lit(0.0)))


def weighted_f1(per_class_rows: DataFrame, group: list[str]) -> DataFrame:
    """F1 averaged over classes weighted by support; NULL when a group has no support."""
    return per_class_rows.groupBy(*group).agg(
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support").cast("double")).alias("f1"))


def roc_auc(df: DataFrame, group: list[str], target: str, score: str) -> DataFrame:
    """Exact area under the ROC curve per group; ties count half.

    Positives have target 1, negatives 0. Rows are first reduced to one row per
    distinct score with positive and negative counts; the number of negatives
    below each score is then an exclusive running sum. NULL when a group lacks
    either class.
    """
    counts = df.where(F.col(target).isin(0, 1) & F.col(score).isNotNull()).groupBy(
        *group, F.col(score).alias("_score")).agg(
        F.count_if(F.col(target) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(target) == 0).cast("double").alias("_neg"))
    ranked = prefix_sums(counts, group, ["_score"], ["_neg"])
    return ranked.groupBy(*group).agg(
        F.try_divide(F.sum(F.col("_pos") * (F.col("before__neg") + F.col("_neg") / 2.0)),
                     F.sum("_pos") * F.sum("_neg")).alias("auc"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")).select(
        *group, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("auc")).alias("auc"))

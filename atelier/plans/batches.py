"""Training batches and mixup over scored examples.

Batch positions are dense positions within (split, epoch): training examples
are ordered by a seeded hash of (epoch, example) so each epoch is a fresh,
repeatable permutation; validation and test keep example order. Positions
come from ``dense_position`` (range partitioning plus broadcast offsets), so a
split with billions of rows is never numbered in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.hashing import uniform
from atelier.operators import losses
from atelier.operators.sequence import dense_position
from atelier.plans.evaluation import CLASS_TASKS, LOSS_WEIGHTS, SMOOTHING, scored

BATCH_SIZE = 32
EPOCHS = 30
SEED = 42
MIXUP_ALPHA = 0.2


def assign_batches(examples: DataFrame, batch_size: int = BATCH_SIZE, epochs: int = EPOCHS, seed: int = SEED,
                   shuffled_split: str = "train") -> DataFrame:
    """Rows of ``(split, epoch, example_id, position, batch)`` for distinct (example_id, split).

    Shuffled-split examples get one row per epoch; other splits one row at epoch 0.
    The last batch of a (split, epoch) is kept however short.
    """
    ex = examples.select("example_id", "split").distinct()
    train = ex.where(F.col("split") == shuffled_split).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    fixed_order = ex.where(~F.col("split").eqNullSafe(F.lit(shuffled_split))).withColumn("epoch", F.lit(0))
    rows = train.unionByName(fixed_order)
    salt = F.concat(F.lit("epoch:"), F.col("epoch").cast("string"))
    rows = rows.withColumn("_draw", F.when(F.col("split") == shuffled_split, uniform(seed, salt, "example_id"))
                           .otherwise(F.lit(0.0)))
    placed = dense_position(rows, ["split", "epoch"], ["_draw", "example_id"], name="position")
    return placed.select("split", F.col("epoch").cast("int").alias("epoch"), "example_id", "position",
                         F.floor(F.col("position") / batch_size).cast("bigint").alias("batch"))


def epoch_batch_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of 32 per epoch: reshuffled for train, fixed order for val and test."""
    return assign_batches(scored(spark, tables_dir))


def beta_weights(batches: DataFrame, alpha: float = MIXUP_ALPHA, seed: int = SEED) -> DataFrame:
    """One Beta(alpha, alpha) draw per (epoch, batch), seeded by the batch; alpha <= 0 gives 1."""

    @F.pandas_udf("double")
    def draw(epoch: pd.Series, batch: pd.Series) -> pd.Series:
        if alpha <= 0:
            return pd.Series(np.ones(len(epoch)))
        out = [np.random.default_rng([seed, int(e), int(b)]).beta(alpha, alpha) for e, b in zip(epoch, batch)]
        return pd.Series(out, dtype="float64")

    return batches.select("epoch", "batch").distinct().withColumn("lam", draw("epoch", "batch"))


def features_column() -> F.Column:
    """The shared feature vector of a scored example: all logits in one array."""
    return F.concat("style_logits", "artist_logits", "genre_logits", F.array(F.col("hidden_logit")))


def mixup_frame(scored_rows: DataFrame, batches: DataFrame, alpha: float = MIXUP_ALPHA, seed: int = SEED) -> DataFrame:
    """Mix each example with a partner drawn by a per-batch permutation.

    Returns, per (run_id, epoch, batch, example_id): the partner, the batch's
    weight ``lam``, mixed features ``lam*x + (1-lam)*x'``, and both target sets.
    Batches hold at most ``BATCH_SIZE`` rows, so the per-batch window is small.
    """
    b = batches.select("epoch", "batch", "example_id", "position")
    salt = F.concat(F.lit("mixup:"), F.col("epoch").cast("string"), F.lit(":"), F.col("batch").cast("string"))
    w = Window.partitionBy("epoch", "batch").orderBy(uniform(seed, salt, "example_id"), "example_id")
    slot = Window.partitionBy("epoch", "batch").orderBy("position")
    b = b.withColumn("_slot", F.row_number().over(slot)).withColumn("_perm", F.row_number().over(w))
    partners = b.select("epoch", "batch", F.col("_slot").alias("_perm"), F.col("example_id").alias("partner_id"))
    paired = b.join(partners, ["epoch", "batch", "_perm"]).select("epoch", "batch", "example_id", "partner_id")
    paired = paired.join(beta_weights(batches, alpha, seed), ["epoch", "batch"])
    rows = scored_rows.select(
        "run_id", "example_id", features_column().alias("x"),
        *[F.col(f"{t}_idx").alias(f"{t}_a") for t in CLASS_TASKS],
        F.col("hidden_target").alias("hidden_a"), F.col("mask").alias("mask_a"),
        "style_logits", "artist_logits", "genre_logits", "hidden_logit", "heatmap_logits")
    other = scored_rows.select(
        "run_id", F.col("example_id").alias("partner_id"), features_column().alias("x_b"),
        *[F.col(f"{t}_idx").alias(f"{t}_b") for t in CLASS_TASKS],
        F.col("hidden_target").alias("hidden_b"), F.col("mask").alias("mask_b"))
    mixed = rows.join(paired, "example_id").join(other, ["run_id", "partner_id"])
    lam = F.col("lam")
    return mixed.withColumn("features", F.zip_with("x", "x_b", lambda a, c: (lam * a + (1 - lam) * c).cast("float")))


def _training_batches(rows: DataFrame, epoch: int | None) -> DataFrame:
    b = assign_batches(rows).where(F.col("split") == "train")
    return b if epoch is None else b.where(F.col("epoch") == epoch)


def mixup_batches(spark: SparkSession, tables_dir: str, epoch: int | None = None) -> DataFrame:
    """Mixup of every training batch of every epoch (or of one ``epoch``), per run."""
    rows = scored(spark, tables_dir)
    batches = _training_batches(rows, epoch)
    out = mixup_frame(rows.where(F.col("split") == "train"), batches)
    return out.select("run_id", "epoch", "batch", "example_id", "partner_id", "lam", "features",
                      *[f"{t}_a" for t in CLASS_TASKS], "hidden_a",
                      *[f"{t}_b" for t in CLASS_TASKS], "hidden_b")


def mixup_loss(spark: SparkSession, tables_dir: str, epoch: int | None = None) -> DataFrame:
    """Per batch: each loss component as ``lam*L(targets a) + (1-lam)*L(targets b)``, and the weighted total.

    The model outputs are the scored logits of each example; targets a are its
    own labels and targets b its partner's.
    """
    rows = scored(spark, tables_dir)
    batches = _training_batches(rows, epoch)
    m = mixup_frame(rows.where(F.col("split") == "train"), batches)
    group = ["run_id", "epoch", "batch"]
    aggs = [F.first("lam").alias("lam"), F.count(F.lit(1)).cast("bigint").alias("rows")]
    for side in ("a", "b"):
        for t in CLASS_TASKS:
            label = F.col(f"{t}_{side}")
            ce = losses.smoothed_cross_entropy(f"{t}_logits", label, SMOOTHING)
            aggs.append(F.avg(F.when(label != -1, ce)).alias(f"_{t}_{side}"))
        aggs.append(F.avg(losses.binary_cross_entropy("hidden_logit", f"hidden_{side}")).alias(f"_hidden_{side}"))
        t_arr = losses.mask_targets(f"mask_{side}")
        aggs += [F.sum(losses.pixel_bce_sum("heatmap_logits", t_arr)).alias(f"_bce_{side}"),
                 F.sum(F.size("heatmap_logits")).alias(f"_px_{side}"),
                 F.avg(losses.dice("heatmap_logits", t_arr)).alias(f"_dice_{side}")]
    per_batch = m.groupBy(*group).agg(*aggs)
    lam = F.col("lam")
    cols, total = [], None
    for name, weight in LOSS_WEIGHTS.items():
        if name == "heatmap":
            a = F.try_divide(F.col("_bce_a"), F.col("_px_a")) + (1 - F.col("_dice_a"))
            b = F.try_divide(F.col("_bce_b"), F.col("_px_b")) + (1 - F.col("_dice_b"))
        else:
            a, b = F.col(f"_{name}_a"), F.col(f"_{name}_b")
        mixed = lam * a + (1 - lam) * b
        cols.append(mixed.alias(name))
        term = F.lit(weight) * F.coalesce(mixed, F.lit(0.0))
        total = term if total is None else total + term
    return per_batch.select(*group, "lam", "rows", *cols, total.alias("total"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

EPOCH_BATCH_ASSIGNMENT_SQL = f"""
WITH ex AS (SELECT DISTINCT example_id, split FROM scored_examples),
r AS (SELECT split, e::INTEGER AS epoch, example_id,
             (('0x' || substr(md5('{SEED}:epoch:' || e || ':' || example_id), 1, 13))::UBIGINT::DOUBLE
              / 4503599627370496.0) AS draw
      FROM ex, range({EPOCHS}) t(e) WHERE split = 'train'
      UNION ALL SELECT split, 0, example_id, 0.0 FROM ex WHERE split <> 'train'),
p AS (SELECT *, (row_number() OVER (PARTITION BY split, epoch ORDER BY draw, example_id) - 1)::BIGINT AS position
      FROM r)
SELECT split, epoch, example_id, position, (position // {BATCH_SIZE})::BIGINT AS batch FROM p"""

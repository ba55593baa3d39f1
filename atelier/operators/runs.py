"""Training-run logs as tables: epoch means, early stopping replay and best trials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(value: str = "value") -> Column:
    """True for a loss value that is neither NULL nor NaN."""
    v = F.col(value)
    return v.isNotNull() & ~F.isnan(v)


def epoch_means(log: DataFrame, keys: list[str] = ("run_id", "phase", "epoch", "metric"),
                value: str = "value") -> DataFrame:
    """Unweighted mean of batch values per key; NaN and NULL values are left out.

    Every batch weighs the same whatever its size. ``batches`` counts the values
    used; ``loss`` is NULL when none remain. Callers remove repeated deliveries first.
    """
    ok = usable(value)
    return log.groupBy(*keys).agg(
        F.count_if(ok).cast("bigint").alias("batches"),
        F.avg(F.when(ok, F.col(value))).alias("loss"))


def early_stop(epoch_losses: DataFrame, patience: int = 7, run: str = "run_id", epoch: str = "epoch",
               loss: str = "loss") -> DataFrame:
    """Replay early stopping on per-epoch validation losses, one row per run.

    An epoch improves when its loss is non-NULL and strictly below every earlier
    non-NULL loss. Training stops at the first epoch where ``patience`` epochs
    in a row have passed without improvement; later epochs are ignored. Returns
    ``best_epoch``, ``best_loss`` (the last improvement up to the stop),
    ``stop_epoch`` (NULL when patience never runs out) and ``epochs_seen``.
    A run has one row per epoch here, so the per-run window stays small.
    """
    w = Window.partitionBy(run).orderBy(epoch)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_min = F.min(loss).over(earlier)
    improves = F.col(loss).isNotNull() & (prev_min.isNull() | (F.col(loss) < prev_min))
    steps = (epoch_losses.select(run, epoch, loss)
             .withColumn("_improves", improves)
             .withColumn("_rn", F.row_number().over(w)))
    steps = steps.withColumn("_last", F.coalesce(F.max(F.when(F.col("_improves"), F.col("_rn"))).over(upto),
                                                 F.lit(0)))
    steps = steps.withColumn("_stops", (F.col("_rn") - F.col("_last")) >= patience)
    stop = steps.groupBy(run).agg(F.min(F.when(F.col("_stops"), F.col(epoch))).alias("stop_epoch"))
    within = steps.join(stop, run).where(F.col("stop_epoch").isNull() | (F.col(epoch) <= F.col("stop_epoch")))
    return within.groupBy(run).agg(
        F.max(F.when(F.col("_improves"), F.col(epoch))).cast("int").alias("best_epoch"),
        F.max_by(F.col(loss), F.when(F.col("_improves"), F.col(epoch))).alias("best_loss"),
        F.first("stop_epoch").cast("int").alias("stop_epoch"),
        F.count(F.lit(1)).cast("int").alias("epochs_seen"))

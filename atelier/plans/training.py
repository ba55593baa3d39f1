"""Training and search runs analysed from their metric logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators.runs import early_stop, epoch_means
from atelier.sources.tables import read_table

PATIENCE = 7
LATE_AFTER = "10 minutes"


def metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch loss rows with repeated deliveries (same ``log_id``) removed."""
    return read_table(spark, tables_dir, "metric_log").dropDuplicates(["log_id"])


def epoch_losses_frame(log: DataFrame) -> DataFrame:
    return epoch_means(log, ["run_id", "phase", "epoch", "metric"]).select(
        "run_id", "phase", "epoch", "metric", "batches", "loss")


def epoch_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean loss per run, phase, epoch and component."""
    return epoch_losses_frame(metric_log(spark, tables_dir))


def validation_totals(losses: DataFrame) -> DataFrame:
    return losses.where((F.col("phase") == "val") & (F.col("metric") == "total"))


def early_stopping_frame(losses: DataFrame, patience: int = PATIENCE) -> DataFrame:
    return early_stop(validation_totals(losses), patience).select(
        "run_id", "best_epoch", "best_loss", "stop_epoch", "epochs_seen")


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best epoch, best loss and stop epoch per run from its validation totals."""
    return early_stopping_frame(epoch_losses_frame(metric_log(spark, tables_dir)))


def search_best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trial with the lowest early-stopping loss per study (ties to the lowest run_id)."""
    runs = read_table(spark, tables_dir, "runs").where(F.col("kind") == "trial")
    stops = early_stopping(spark, tables_dir).where(F.col("best_loss").isNotNull())
    cands = runs.join(stops, "run_id")
    best = cands.groupBy("study").agg(
        F.min_by(F.struct("run_id", "best_loss", "best_epoch", "status", "params"),
                 F.struct("best_loss", "run_id")).alias("b"),
        F.count(F.lit(1)).cast("bigint").alias("trials"))
    return best.select("study", "b.run_id", "b.best_loss", "b.best_epoch", "b.status", "b.params", "trials")


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings, status, epochs logged, last log time and late deliveries per run."""
    runs = read_table(spark, tables_dir, "runs")
    log = metric_log(spark, tables_dir)
    late = F.col("received_at") > F.col("logged_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    per_run = log.groupBy("run_id").agg(
        F.count_distinct("epoch").cast("bigint").alias("epochs_logged"),
        F.max("logged_at").alias("last_logged_at"),
        F.count_if(late).cast("bigint").alias("late_rows"))
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id", "study", "kind", "status",
        F.expr("try_cast(params['learning_rate'] AS DOUBLE)").alias("learning_rate"),
        F.expr("try_cast(params['weight_decay'] AS DOUBLE)").alias("weight_decay"),
        F.coalesce("epochs_logged", F.lit(0)).cast("bigint").alias("epochs_logged"),
        "last_logged_at",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_LOG = "SELECT DISTINCT ON (log_id) * FROM metric_log"

# A value is usable when it is neither NULL nor NaN; NaN is recognised from its text
# form because DuckDB's isnan() misses some stored NaN bit patterns.
_USABLE = "value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')"

EPOCH_LOSSES_SQL = f"""
SELECT run_id, phase, epoch, metric,
       count(*) FILTER (WHERE {_USABLE})::BIGINT AS batches,
       avg(value) FILTER (WHERE {_USABLE}) AS loss
FROM ({_LOG}) GROUP BY ALL"""

EARLY_STOPPING_SQL = f"""
WITH v AS (SELECT run_id, epoch, loss FROM ({EPOCH_LOSSES_SQL}) WHERE phase = 'val' AND metric = 'total'),
a AS (SELECT *, min(loss) OVER (PARTITION BY run_id ORDER BY epoch
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS rn FROM v),
b AS (SELECT *, loss IS NOT NULL AND (prev IS NULL OR loss < prev) AS imp FROM a),
c AS (SELECT *, rn - coalesce(max(CASE WHEN imp THEN rn END) OVER (PARTITION BY run_id ORDER BY epoch
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS since FROM b),
s AS (SELECT run_id, min(CASE WHEN since >= {PATIENCE} THEN epoch END) AS stop_epoch FROM c GROUP BY run_id),
k AS (SELECT c.*, s.stop_epoch FROM c JOIN s USING (run_id) WHERE s.stop_epoch IS NULL OR epoch <= s.stop_epoch)
SELECT run_id, max(CASE WHEN imp THEN epoch END)::INTEGER AS best_epoch,
       arg_max(loss, CASE WHEN imp THEN epoch END) AS best_loss,
       any_value(stop_epoch)::INTEGER AS stop_epoch, count(*)::INTEGER AS epochs_seen
FROM k GROUP BY run_id"""

SEARCH_BEST_TRIAL_SQL = f"""
WITH e AS ({EARLY_STOPPING_SQL}),
c AS (SELECT r.study, r.run_id, e.best_loss, e.best_epoch, r.status, r.params
      FROM runs r JOIN e USING (run_id) WHERE r.kind = 'trial' AND e.best_loss IS NOT NULL)
SELECT study, run_id, best_loss, best_epoch, status, params, trials FROM (
  SELECT *, row_number() OVER (PARTITION BY study ORDER BY best_loss, run_id) AS rn,
         count(*) OVER (PARTITION BY study)::BIGINT AS trials FROM c) WHERE rn = 1"""

RUN_HISTORY_SQL = f"""
WITH l AS (SELECT run_id, count(DISTINCT epoch)::BIGINT AS epochs_logged, max(logged_at) AS last_logged_at,
                  count(*) FILTER (WHERE received_at > logged_at + INTERVAL 10 MINUTE)::BIGINT AS late_rows
           FROM ({_LOG}) GROUP BY run_id)
SELECT r.run_id, r.study, r.kind, r.status, TRY_CAST(r.params['learning_rate'] AS DOUBLE) AS learning_rate,
       TRY_CAST(r.params['weight_decay'] AS DOUBLE) AS weight_decay, coalesce(l.epochs_logged, 0) AS epochs_logged,
       l.last_logged_at, coalesce(l.late_rows, 0) AS late_rows
FROM runs r LEFT JOIN l USING (run_id)"""

STREAM_EARLY_STOP_SQL = f"""
SELECT run_id, stop_epoch, best_epoch, best_loss FROM ({EARLY_STOPPING_SQL}) WHERE stop_epoch IS NOT NULL"""

STREAM_REQUEST_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, received_at::TIMESTAMP) AS window_start, status,
       count(DISTINCT request_id)::BIGINT AS requests, count(DISTINCT client_id)::BIGINT AS clients
FROM annotation_requests GROUP BY ALL"""

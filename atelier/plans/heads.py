"""Classifier heads fitted on the logits of a scored run, and a seeded search over their settings.

All heads read one shared vector: the logits of every task, joined. A class head
scores each class of its task by the class's own weights on that vector plus a
weight on the class's own logit that all classes share. Regularisation keeps the
own weights small where there are few examples, so classes that never appear in
training can still be predicted. Each (example, class) pair is one row of a binary
logistic regression, and the best-scoring class is the prediction. The hidden
head is a plain logistic regression on the vector. Everything is Spark ML; only
fitted coefficients reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.plans.batches import features_column
from atelier.plans.evaluation import CLASS_TASKS, scored
from atelier.sources import storage
from atelier.sources.tables import read_table

TRIALS = 20
SEED = 42
# Size of the vector beside the class's own logit: the smaller, the more examples a class needs to depart from that.
OWN_SCALE = 0.1
DEFAULTS = {"regParam": 0.01, "elasticNetParam": 0.0, "maxIter": 100}


def final_run_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows of the final run with the lowest run id."""
    runs = read_table(spark, tables_dir, "runs").where(F.col("kind") == "final")
    first = runs.agg(F.min("run_id").alias("run_id"))
    return scored(spark, tables_dir).join(first, "run_id", "left_semi")


def candidates(rows: DataFrame, task: str) -> DataFrame:
    """One row per (example, class) with the shared vector, the class's own logit and a 0/1 label."""
    base = rows.select("example_id", "split", F.col(f"{task}_idx").alias("target"),
                       array_to_vector(F.transform(features_column(), lambda x: x * OWN_SCALE)).alias("vector"),
                       F.posexplode(f"{task}_logits").alias("cls", "logit"))
    return base.withColumns({"logit": F.col("logit").cast("double"),
                             "label": (F.col("cls") == F.col("target")).cast("double")})


def _lr(params: dict, standardization: bool = True) -> LogisticRegression:
    p = {**DEFAULTS, **params}
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=p["regParam"],
                              elasticNetParam=p["elasticNetParam"], maxIter=int(p["maxIter"]), standardization=standardization)


def class_pipeline(params: dict) -> Pipeline:
    return Pipeline(stages=[OneHotEncoder(inputCol="cls", outputCol="class", dropLast=False, handleInvalid="keep"),
                            VectorAssembler(inputCols=["vector"], outputCol="shared"),  # names the vector's parts
                            Interaction(inputCols=["class", "shared"], outputCol="own"),
                            VectorAssembler(inputCols=["own", "logit"], outputCol="features"),
                            _lr(params, standardization=False)])  # which would favour the rare classes' weights


def hidden_frame(rows: DataFrame) -> DataFrame:
    return rows.select("example_id", "split", array_to_vector(features_column()).alias("features"),
                       F.col("hidden_target").cast("double").alias("label"))


def hidden_pipeline(params: dict) -> Pipeline:
    return Pipeline(stages=[_lr(params)])


def class_predictions(model: PipelineModel, cands: DataFrame) -> DataFrame:
    """Best-scoring class per example (ties to the smaller class); groups hold one row's classes."""
    scored_c = model.transform(cands).withColumn("_p", vector_to_array("probability")[1])
    w = Window.partitionBy("example_id").orderBy(F.col("_p").desc(), F.col("cls").asc())
    best = scored_c.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select("example_id", "split", "target", F.col("cls").alias("prediction"))


def _log_loss_class(model: PipelineModel, cands: DataFrame) -> DataFrame:
    """Mean negative log of the softmax over candidate scores at the true class."""
    raw = model.transform(cands).withColumn("_m", vector_to_array("rawPrediction")[1])
    per_row = raw.groupBy("example_id").agg(
        F.max("_m").alias("_mx"),
        F.max(F.when(F.col("label") == 1.0, F.col("_m"))).alias("_true"),
        F.collect_list("_m").alias("_all"))
    lse = F.col("_mx") + F.log(F.aggregate("_all", F.lit(0.0), lambda a, v: a + F.exp(v - F.col("_mx"))))
    return per_row.where(F.col("_true").isNotNull()).agg(F.avg(lse - F.col("_true")).alias("loss"))


def trainable_tasks(train: DataFrame) -> list[str]:
    """Tasks with at least one labelled training row (unknown artist labels do not count)."""
    tasks = [t for t in CLASS_TASKS if not train.where(F.col(f"{t}_idx") != -1).isEmpty()]
    return tasks + (["hidden"] if not train.isEmpty() else [])


def fit_all(train: DataFrame, params: dict, tasks: list[str] | None = None) -> dict[str, PipelineModel]:
    """Fit the class heads and the hidden head on ``train`` (only ``tasks`` when given)."""
    tasks = tasks if tasks is not None else [*CLASS_TASKS, "hidden"]
    models = {}
    for task in CLASS_TASKS:
        if task in tasks:
            c = candidates(train, task).where(F.col("target") != -1)
            models[task] = class_pipeline(params).fit(c)
    if "hidden" in tasks:
        models["hidden"] = hidden_pipeline(params).fit(hidden_frame(train))
    return models


def test_report(models: dict[str, PipelineModel], test: DataFrame) -> DataFrame:
    """Rows and accuracy of each fitted head on ``test`` (unknown artist labels skipped)."""
    parts = []
    for task in CLASS_TASKS:
        if task not in models:
            continue
        preds = class_predictions(models[task], candidates(test, task).where(F.col("target") != -1))
        parts.append(preds.agg(F.lit(task).alias("task"), F.count(F.lit(1)).cast("bigint").alias("test_rows"),
                               F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("test_accuracy")))
    if "hidden" not in models:
        return _union(parts) if parts else test.sparkSession.createDataFrame(
            [], "task string, test_rows bigint, test_accuracy double")
    hidden = models["hidden"].transform(hidden_frame(test))
    parts.append(hidden.agg(F.lit("hidden").alias("task"), F.count(F.lit(1)).cast("bigint").alias("test_rows"),
                            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the heads on train and val of the first final run, save them, reload and score test."""
    rows = final_run_rows(spark, tables_dir).checkpoint(eager=True)
    train = rows.where(F.col("split").isin("train", "val"))
    test = rows.where(F.col("split") == "test")
    models = fit_all(train, {}, trainable_tasks(train))
    root = f"{storage.output_root(spark)}/models/heads-{storage.new_run_id()}"
    for task, model in models.items():
        model.write().save(f"{root}/{task}")
    reloaded = {task: PipelineModel.load(f"{root}/{task}") for task in models}
    return test_report(reloaded, test)


def trial_settings(n: int = TRIALS, seed: int = SEED) -> list[dict]:
    """Seeded settings: regularisation on a log scale, the L1 share and iterations on linear scales."""
    import random
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        out.append({"trial": i, "regParam": 10 ** rnd.uniform(-4, 0), "elasticNetParam": rnd.uniform(0, 1),
                    "maxIter": rnd.randint(10, 60)})
    return out


def validation_loss(models: dict[str, PipelineModel], val: DataFrame) -> dict[str, float]:
    """Validation log loss per task; NaN for a task without a fitted head or validation rows."""
    losses = {t: float("nan") for t in (*CLASS_TASKS, "hidden")}
    for task in CLASS_TASKS:
        if task not in models:
            continue
        row = _log_loss_class(models[task], candidates(val, task).where(F.col("target") != -1)).first()
        losses[task] = row["loss"] if row and row["loss"] is not None else float("nan")
    if "hidden" not in models:
        return losses
    hidden = models["hidden"].transform(hidden_frame(val)).withColumn("_p", vector_to_array("probability")[1])
    eps = 1e-12
    row = hidden.agg(F.avg(-(F.col("label") * F.log(F.greatest(F.col("_p"), F.lit(eps)))
                             + (1 - F.col("label")) * F.log(F.greatest(1 - F.col("_p"), F.lit(eps)))))).first()
    losses["hidden"] = row[0] if row[0] is not None else float("nan")
    return losses


def tune_heads(spark: SparkSession, tables_dir: str, n_trials: int = TRIALS, parallel: int = 8) -> DataFrame:
    """Run the seeded trials (train on 'train', score 'val') and mark the lowest total validation loss.

    Trials are fitted concurrently from a small thread pool and scored one after another.
    A task without labelled training rows gets no head and a NaN loss. The
    winner's heads are saved under ``models/tuned-heads-<run>``.
    """
    rows = final_run_rows(spark, tables_dir).checkpoint(eager=True)
    train = rows.where(F.col("split") == "train")
    val = rows.where(F.col("split") == "val")
    tasks = trainable_tasks(train)

    def score(setting: dict) -> tuple:
        losses = validation_loss(fitted[setting["trial"]], val)
        total = sum(losses[t] for t in tasks) if tasks else float("nan")  # NaN if any head failed
        return (setting["trial"], float(setting["regParam"]), float(setting["elasticNetParam"]),
                int(setting["maxIter"]), *[float(losses[t]) for t in (*CLASS_TASKS, "hidden")], float(total))

    settings = trial_settings(n_trials)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        fitted = dict(enumerate(pool.map(lambda setting: fit_all(train, setting, tasks), settings)))
    results = [score(setting) for setting in settings]
    schema = ("trial int, reg_param double, elastic_net double, max_iter int, style_loss double, "
              "artist_loss double, genre_loss double, hidden_loss double, val_loss double")
    scored_trials = [r for r in results if not math.isnan(r[-1])]
    best = min(scored_trials, key=lambda r: (r[-1], r[0]))[0] if scored_trials else -1
    root = f"{storage.output_root(spark)}/models/tuned-heads-{storage.new_run_id()}"
    for task, model in fitted.get(best, {}).items():
        model.write().save(f"{root}/{task}")
    return spark.createDataFrame(results, schema).withColumn("best", F.col("trial") == F.lit(best))

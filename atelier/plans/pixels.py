"""Classifiers trained on the pixels of delivered examples.

Each composite becomes a small colour grid and its colour statistics. Principal
components, learned from the training split, condense them, and one logistic
regression per task predicts from the components. All fits are Spark ML jobs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.operators import images as kernels
from atelier.operators import metrics
from atelier.plans.evaluation import CLASS_TASKS
from atelier.plans.examples import load_training_examples
from atelier.sources import storage
from atelier.sources.pictures import plain_images

TASKS = (*CLASS_TASKS, "hidden")
GRID = 8
# What is tried: the number of components and the regularisation of the classifiers.
SETTINGS = ((4, 0.001), (4, 0.01), (16, 0.01), (16, 0.1))
LEAST_PROBABILITY = 1e-6  # of a class that training never saw
IMAGES_PER_BATCH = 64
ROWS_PER_PARTITION = 4000  # every pass of a fit starts one task for each partition


def picture_features(pixels: np.ndarray) -> np.ndarray:
    """Colours of an 8 x 8 grid, then mean, deviation and five quantiles of each channel, all within 0 to 1."""
    rgb = kernels.to_rgb(pixels)
    flat = rgb.reshape(-1, 3)
    stats = [flat.mean(axis=0), flat.std(axis=0), *np.percentile(flat, [10, 25, 50, 75, 90], axis=0)]
    return np.concatenate([kernels.resize(rgb, GRID, GRID).ravel(), *stats]) / 255


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features(contents: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in contents:
        for start in range(0, len(batch), IMAGES_PER_BATCH):
            pixels = (kernels.decode(c) for c in batch.iloc[start:start + IMAGES_PER_BATCH])
            yield pd.Series([None if p is None else picture_features(p) for p in pixels], dtype=object)


def pixel_features(examples: DataFrame) -> DataFrame:
    """``id``, ``split``, the labels and the ``pixels`` vector of every example with a decodable ``composite``."""
    files = examples.select(F.col("id").cast("string").alias("path"), F.col("composite").alias("content"), "id", "split", *TASKS)
    found = plain_images(files).select("id", "split", *TASKS, _features("content").alias("pixels"))
    return found.where("pixels IS NOT NULL").withColumn("pixels", array_to_vector("pixels"))


def labelled(rows: DataFrame, task: str) -> DataFrame:
    """Rows with a known label of ``task``."""
    label = F.col(task).cast("double")
    return rows.withColumn("label", label).where(F.col("label") >= 0)


def fit(train: DataFrame, components: int, reg: float) -> dict[str, PipelineModel]:
    """One saved-as-a-whole pipeline for each task that has labels."""
    shared = Pipeline(stages=[StandardScaler(inputCol="pixels", outputCol="scaled", withMean=True),
                              PCA(k=components, inputCol="scaled", outputCol="components"),
                              StandardScaler(inputCol="components", outputCol="features")]).fit(train)
    ready = shared.transform(train).select("features", *TASKS).cache()
    models = {}
    for task in TASKS:
        rows = labelled(ready, task)
        if not rows.isEmpty():
            # The components already have one scale.
            head = LogisticRegression(regParam=reg, standardization=False).fit(rows)
            models[task] = PipelineModel([*shared.stages, head])
    ready.unpersist()
    return models


def mean_loss(models: dict[str, PipelineModel], rows: DataFrame) -> float:
    """The mean negative log probability of the right labels, summed over tasks; tasks without rows count nothing."""
    total = 0.0
    for task, model in models.items():
        right = F.get(vector_to_array("probability"), F.col("label").cast("int"))
        loss = -F.log(F.greatest(F.coalesce(right, F.lit(0.0)), F.lit(LEAST_PROBABILITY)))
        total += model.transform(labelled(rows, task)).agg(F.avg(loss)).first()[0] or 0.0
    return total


def test_metrics(models: dict[str, PipelineModel], test: DataFrame) -> DataFrame:
    """``task, test_rows, accuracy, weighted_f1, auc`` for every task, with NULL metrics where nothing was tested."""
    parts = [model.transform(labelled(test, task)).select(F.lit(task).alias("task"), "label", "prediction", vector_to_array("probability").alias("p"))
             for task, model in models.items()]
    found = test.sparkSession.createDataFrame([(t,) for t in TASKS], "task string")
    if not parts:
        return found.selectExpr("task", "0L AS test_rows", "CAST(NULL AS DOUBLE) AS accuracy", "CAST(NULL AS DOUBLE) AS weighted_f1", "CAST(NULL AS DOUBLE) AS auc")
    predicted = parts[0]
    for part in parts[1:]:
        predicted = predicted.unionByName(part)
    predicted = predicted.checkpoint()
    classes = predicted.where("task != 'hidden'")
    f1 = metrics.weighted_f1(metrics.per_class(metrics.confusion(classes, ["task"]), ["task"]), ["task"])
    auc = metrics.roc_auc(predicted.where("task = 'hidden'").withColumn("score", F.get("p", F.lit(1))), ["task"], "label", "score")
    joined = found.join(metrics.accuracy(predicted, ["task"]), "task", "left").join(f1, "task", "left").join(auc, "task", "left")
    return joined.select("task", F.coalesce("rows", F.lit(0)).cast("long").alias("test_rows"), "accuracy", F.col("f1").alias("weighted_f1"), "auc")


def train(examples: DataFrame, folder: str, settings: tuple[tuple[int, float], ...] = SETTINGS) -> DataFrame:
    """Fit all ``settings`` on split 'train', save the one with the lowest loss on 'val' under ``folder``, and test that.

    Settings are fitted one after another, because the decomposition behind the principal components isn't safe to run in
    several threads of one process. Without validation rows the first one wins; without training
    rows nothing is saved. Metrics come from the models as read back, and only split 'test' enters them.
    """
    rows = pixel_features(examples).checkpoint()
    rows = rows.coalesce(1 + rows.count() // ROWS_PER_PARTITION)
    part = {s: rows.where(F.col("split") == s) for s in ("train", "val", "test")}
    if part["train"].isEmpty():
        return test_metrics({}, part["test"])
    tried = [fit(part["train"], *s) for s in settings]
    losses = [mean_loss(m, part["val"]) for m in tried]
    best = tried[losses.index(min(losses))]
    for task, model in best.items():
        model.write().save(f"{folder}/{task}")
    return test_metrics({task: PipelineModel.load(f"{folder}/{task}") for task in best}, part["test"])


def train_on_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the delivered examples; the models and their test metrics are saved with the other outputs."""
    root, run = storage.output_root(spark), storage.new_run_id()
    report = train(load_training_examples(spark, tables_dir), f"{root}/models/pixels-{run}").checkpoint()
    storage.publish_json_rows(report, f"{root}/reports/pixel_models", run)
    return report

"""Pixels through Spark's image source, and classifiers trained on them."""

from __future__ import annotations

import struct
import threading
import zlib

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from atelier.plans import pixels

FILES = "path string, length long, content binary"


@pytest.fixture(scope="module")
def jpeg(spark):
    """A JPEG file of one colour, written by the Java runtime that Spark uses."""
    jvm = spark.sparkContext._jvm

    def made(colour: tuple[int, int, int], width: int = 24, height: int = 16) -> bytes:
        picture = jvm.java.awt.image.BufferedImage(width, height, 1)
        pen = picture.createGraphics()
        pen.setColor(jvm.java.awt.Color(*colour))
        pen.fillRect(0, 0, width, height)
        out = jvm.java.io.ByteArrayOutputStream()
        jvm.javax.imageio.ImageIO.write(picture, "jpg", out)
        return bytes(out.toByteArray())
    return made


def test_models_learn_colours_and_keep_their_metrics(spark, jpeg, tmp_path):
    # Made-up examples: each style has a colour, artists are partly unknown, and the hidden label follows the brightness.
    colours, r = [(220, 40, 40), (40, 220, 40), (40, 40, 220)], np.random.default_rng(3)
    rows = []
    for i in range(90):
        style, split = i % 3, ("train", "train", "val", "test", "train")[i // 3 % 5]
        colour = [int(np.clip(c + r.integers(-25, 25), 0, 255)) for c in colours[style]]
        rows.append((i, split, jpeg(tuple(colour)), style, style if i % 4 else -1, 2 - style, float(style == 0)))
    examples = spark.createDataFrame(rows + [(90, "test", None, 0, 0, 0, 1.0)],
                                     "id long, split string, composite binary, style int, artist int, genre int, hidden float")
    found = {r.task: r for r in pixels.train(examples, str(tmp_path / "m"), ((3, 0.01), (2, 1.0))).collect()}
    tested = [row for row in rows if row[1] == "test"]
    assert {t: r.test_rows for t, r in found.items()} == {"style": len(tested), "genre": len(tested), "hidden": len(tested),
                                                          "artist": sum(row[4] >= 0 for row in tested)}
    assert min(r.accuracy for r in found.values()) > 0.9 and found["hidden"].auc > 0.95 and found["style"].auc is None
    # The saved model gives the same metrics again.
    models = {t: PipelineModel.load(str(tmp_path / "m" / t)) for t in pixels.TASKS}
    again = pixels.test_metrics(models, pixels.pixel_features(examples).where(F.col("split") == "test"))
    assert {r.task: r for r in again.collect()} == found


def test_training_without_examples(spark, tmp_path):
    none = spark.createDataFrame([], "id long, split string, composite binary, style int, artist int, genre int, hidden float")
    assert {tuple(r) for r in pixels.train(none, str(tmp_path / "m")).collect()} == {(t, 0, None, None, None) for t in pixels.TASKS}

"""CSV deliveries: columns by name, values that don't fit, and text that survives unchanged."""

from __future__ import annotations

import logging

from pyspark.sql import types as T

from atelier.plans.deliveries import load_delivery
from atelier.sources import storage

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("width", T.IntegerType()), T.StructField("note", T.StringType())])


def test_values_that_do_not_fit_are_counted_and_kept(spark, tmp_path, caplog):
    # Made-up rows with deliberately broken numbers.
    rows = [("a, \"b\"\nc", "12", " x "), ("", "12px", None), (None, None, ""), ("é", "3000000000", "\ttab"), ("q", "1.5", "'")]
    frame = spark.createDataFrame([(w, n, t, "more") for n, t_, w_ in rows for w, t in [(t_, w_)]], "width string, name string, note string, extra string")
    path = storage.publish_csv(frame, str(tmp_path / "csv"), null_value="\\N")
    with caplog.at_level(logging.WARNING):
        report = {r.column: tuple(r)[2:] for r in load_delivery(spark, path, "t1", SCHEMA, "\\N").collect()}
    assert report == {"name": (2, 1, 5, 0, 1), "width": (1, 2, 5, 3, 4), "note": (3, 3, 5, 0, 1)}
    assert "another order" in caplog.text
    root = storage.output_root(spark)
    loaded = storage.read_layer(spark, f"{root}/deliveries/t1")
    assert {(r.name, r.note) for r in loaded.collect()} == {(n, note) for n, _, note in rows}
    aside = spark.read.json(storage.latest_version(spark, f"{root}/quarantine/deliveries/t1")).collect()
    assert {r.unfit.width for r in aside} == {"12px", "3000000000", "1.5"}


def test_missing_columns_and_empty_deliveries(spark, tmp_path):
    path = storage.publish_csv(spark.createDataFrame([("7",)], "width string").limit(0).coalesce(1), str(tmp_path / "none"))
    report = {r.column: tuple(r)[2:] for r in load_delivery(spark, path, "t2", SCHEMA).collect()}
    assert report == {"name": (None, 1, 0, 0, 0), "width": (1, 2, 0, 0, 0), "note": (None, 3, 0, 0, 0)}

"""Sources and sinks: CSV, JSON manifests and versioned layers round-trip through fresh folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from atelier.sources import storage
from atelier.sources.tables import RAW_SCHEMA, read_csv


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="atelier-io-", dir="/tmp")


def test_csv_round_trip_with_quotes_and_bad_integers(spark):
    folder = _fresh()
    # Made-up catalogue lines: a doubled quote inside a quoted field and a width that is not a number.
    text = ('filename,artist,genre,description,phash,width,height,genre_count,subset\n'
            'A/x.jpg,ann,"[\'a\', \'b\']","said ""hi""",h1,300,400,2,train\n'
            'A/y.jpg,bo,[],,h2,wide,400,0,test\n')
    with open(os.path.join(folder, "raw.csv"), "w") as fh:
        fh.write(text)
    df = read_csv(spark, os.path.join(folder, "raw.csv"), RAW_SCHEMA)
    rows = {r["filename"]: r for r in df.collect()}
    assert rows["A/x.jpg"]["description"] == 'said "hi"' and rows["A/x.jpg"]["genre"] == "['a', 'b']"
    assert rows["A/y.jpg"]["width"] is None and rows["A/y.jpg"]["height"] == 400
    out = storage.publish_csv(df, os.path.join(folder, "export"))
    again = read_csv(spark, out, RAW_SCHEMA)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_layers_publish_new_versions_and_skip_incomplete_ones(spark):
    folder = _fresh()
    layer = os.path.join(folder, "silver")
    first = storage.publish_parquet(spark.range(3), layer)
    second = storage.publish_parquet(spark.range(5), layer)
    os.makedirs(os.path.join(layer, "v=99999999T999999999999-broken"))
    assert storage.latest_version(spark, layer) == second != first
    assert storage.read_layer(spark, layer).count() == 5


def test_catalog_table_points_at_a_layer_version(spark):
    folder = _fresh()
    v1 = storage.publish_parquet(spark.range(2), os.path.join(folder, "t"))
    storage.register_table(spark, "atelier_io_check", v1)
    v2 = storage.publish_parquet(spark.range(7), os.path.join(folder, "t"))
    storage.register_table(spark, "atelier_io_check", v2)
    assert spark.table("atelier_io_check").count() == 7
    assert spark.read.parquet(v1).count() == 2

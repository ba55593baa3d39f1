"""Tables laid out for their use: an index in buckets, and catalog tables that join in place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from atelier.sources import storage
from atelier.sources.index_store import index_manifest, read_index, upsert_index

UPDATES = "id string, upsert_id long, batch_id long, sent_at timestamp, text string"


def _batch(spark, number, ids, text):
    return spark.createDataFrame([(i, k, number, dt.datetime(2026, 1, number), text) for k, i in enumerate(ids)], UPDATES)


def test_small_update_rewrites_only_its_buckets(spark, tmp_path):
    folder = str(tmp_path / "index")
    ids = [f"r{i}" for i in range(200)]
    assert upsert_index(_batch(spark, 1, ids, "old"), folder, 16).count() == 0
    before = index_manifest(spark, folder)
    assert len(before) == 16
    first = read_index(spark, folder, _batch(spark, 1, [], "").schema)
    rejected = upsert_index(_batch(spark, 2, ["r7", "new"], "new").union(_batch(spark, 3, ["r9", "r9"], "twice")), folder)
    assert [r.repeated_ids for r in rejected.collect()] == [["r9"]]
    after = index_manifest(spark, folder)
    changed = {b for b in after if after[b] != before.get(b)}
    assert 1 <= len(changed) <= 3 and {n for n, _ in after.values()} == {16}
    texts = {r.id: r.text for r in read_index(spark, folder, first.schema).collect()}
    assert texts == {i: "old" for i in ids} | {"r7": "new", "new": "new"}
    assert first.count() == 200  # the version being read stays in place


def test_index_without_accepted_records(spark, tmp_path):
    folder = str(tmp_path / "index")
    empty = _batch(spark, 1, [], "")
    assert read_index(spark, folder, empty.schema).count() == 0
    assert upsert_index(_batch(spark, 1, ["a", "a"], "x"), folder).count() == 1
    assert upsert_index(empty, folder).count() == 0 and read_index(spark, folder, empty.schema).count() == 0


def test_tables_with_equal_buckets_join_in_place(spark):
    rows = spark.range(1000).select(F.concat(F.lit("f"), "id").alias("filename"), "id")
    storage.save_bucketed(rows, "layout_a", "filename", 4)
    storage.save_bucketed(rows.where("id % 2 = 0").withColumnRenamed("id", "other"), "layout_b", "filename", 4)
    joined = spark.table("layout_a").hint("merge").join(spark.table("layout_b"), "filename")
    assert joined.count() == 500
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {r.n for r in spark.table("layout_a").groupBy(F.col("_metadata.file_path").alias("p")).agg(F.count("*").alias("n")).agg(F.count("*").alias("n")).collect()} == {4}

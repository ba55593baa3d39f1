"""Training examples from delivered manifests: resolution of ids, checks, targets and leaks between splits."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pyarrow as pa
import pytest
from atelier.plans import examples
from tests.compare import assert_same
from tests.conftest import duck_for

DAY = [dt.datetime(2026, 1, d) for d in range(1, 6)]


def _entry(id_, split="train", top="a", hidden="b", **more):
    return {"id": id_, "split": split, "filename": f"{id_}.png", "mask": f"{id_}.png", "top_source": top, "hidden_source": hidden,
            "top_style_idx": 3, "top_artist_idx": -1, "top_genre_idx": 5} | more


@pytest.fixture(scope="module")
def manifests(spark):
    """Made-up manifests; some are deliberately corrupted."""
    text = lambda entries: json.dumps(entries, indent=2)
    rows = [("m1", DAY[1], text([_entry(1, top="old"), _entry(2, "val"), _entry(None), 7, _entry(3, "dev")])),
            ("m0", DAY[2], text([_entry(1, top="older"), _entry(1), _entry(4, "test", "c", "c"), _entry(5, "val", "c", None)])),
            ("cut", DAY[3], text([_entry(1), _entry(9)])[:-40]), ("object", DAY[3], "{}"), ("more", DAY[3], "[] []"), ("null", DAY[3], None)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, content string")


def test_last_entry_of_an_id_counts(manifests):
    found = examples.manifest_entries(manifests).collect()
    assert {r.id: r.top_source for r in found if r.id} == {1: "a", 2: "a", 3: "a", 4: "c", 5: "c"}
    assert sum(r.id is None for r in found) == 2
    assert {r.path for r in examples.broken_manifests(manifests).collect()} == {"cut", "object", "more", "null"}


def test_sources_of_several_splits(manifests):
    found = {r[0]: tuple(r[1:]) for r in examples.leaking_sources(examples.manifest_entries(manifests)).collect()}
    assert found == {"a": (1, 1, 0), "b": (1, 1, 0), "c": (0, 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_leakage_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(examples.split_leakage(spark, path), duck_for(path), examples.SPLIT_LEAKAGE_SQL)


def test_delivered_examples_load(spark, sf01):
    rows = examples.load_training_examples(spark, sf01).select("id", "split", "heatmap").collect()
    assert rows and len({r.id for r in rows}) == len(rows) and all(len(r.heatmap) == 224 * 224 for r in rows)

"""Gold refreshed after a larger delivery: splits and indices stay, new rows and labels are added."""

from __future__ import annotations

from collections import Counter

import pytest

from atelier.plans import catalogue
from atelier.plans.refresh import extend_vocabulary, refresh_gold
from atelier.sources.tables import RAW_SCHEMA


def _rows(spark, numbers, styles, artist=lambda i: f"Artist {i % 3}"):
    rows = [(f"{styles[i % len(styles)]}/a-{i}.jpg", artist(i), "['portrait']" if i % 2 else "['marina']", None,
             None if i == 0 else f"{i:016x}", 500, 500, 1, "train") for i in numbers]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _built(raw):
    kept = catalogue.capped_frame(catalogue.silver_frame(raw)).checkpoint()
    return catalogue.encode_and_split(kept, catalogue.vocabularies(kept))


@pytest.fixture(scope="module")
def earlier(spark):
    return _built(_rows(spark, range(60), ["Cubism", "Realism"]))


def test_vocabulary_grows_at_its_end(spark):
    old = spark.createDataFrame([("b", 0), ("d", 1)], "value string, idx int")
    found = spark.createDataFrame([("c",), ("b",), (None,), ("a",)], "value string")
    assert {r.value: r.idx for r in extend_vocabulary(old, found).collect()} == {"b": 0, "d": 1, None: 2, "a": 3, "c": 4}


def test_paintings_and_labels_keep_their_place(spark, earlier):
    gold, vocabularies = earlier
    before = {r.phash: r for r in gold.collect()}
    delivery = _rows(spark, range(150), ["Cubism", "Realism"], lambda i: f"Artist {i % 3}" if i < 60 else "Aardvark").unionByName(
        _rows(spark, range(200, 215), ["Baroque"], lambda i: "Rare"[:3 + i % 2]))
    first = refresh_gold(delivery, gold, vocabularies, cap=50)
    after = {r.phash: r for r in first.collect()}
    assert Counter(r.style for r in after.values()) == {"Cubism": 50, "Realism": 50, "Baroque": 15}
    assert before.keys() <= after.keys() and None in after
    for phash, r in after.items():
        old = before.get(phash)
        assert r.previous_split == (old.split if old else None)
        if old:
            assert (r.split, r.style_idx, r.artist_idx, r.genre_idx) == (old.split, old.style_idx, old.artist_idx, old.genre_idx)
    assert {r.artist_idx for r in after.values() if r.artist == "Aardvark"} == {3}
    assert {r.artist_idx for r in after.values() if r.style == "Baroque"} == {-1} and {r.style_idx for r in after.values() if r.style == "Baroque"} == {2}

    indices = {kind: first.selectExpr(f"{column} AS value", f"{kind}_idx AS idx").where("idx >= 0").distinct()
               for kind, column in (("style", "style"), ("artist", "artist"), ("genre", "primary_genre"))}
    again = {r.phash: r for r in refresh_gold(delivery, first, indices, cap=50).collect()}
    same = lambda rows: {k: (r.split, r.style_idx, r.artist_idx, r.genre_idx) for k, r in rows.items()}
    assert same(again) == same(after)


def test_empty_deliveries(spark, earlier):
    gold, vocabularies = earlier
    none = _rows(spark, range(1), ["Cubism"]).limit(0)
    assert refresh_gold(none, gold, vocabularies).count() == 0
    fresh = refresh_gold(_rows(spark, range(20), ["Cubism"]), gold.limit(0), {k: v.limit(0) for k, v in vocabularies.items()})
    assert fresh.where("previous_split IS NULL").count() == 20

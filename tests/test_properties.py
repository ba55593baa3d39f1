"""Property tests: column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atelier.functions.hashing import uniform
from atelier.functions.text import first_list_item, normalize_whitespace, path_label
from atelier.operators.sequence import dense_position

TEXT = st.text(alphabet=st.sampled_from(list("ab ,'[]\t\n /É_")), max_size=12)


def first_item_rule(s):
    if s is None:
        return None
    t = re.sub(r"[\[\]']", "", s).split(",", 1)[0]
    if t.startswith(" "):
        t = t[1:]
    if t.endswith(" "):
        t = t[:-1]
    return t


def whitespace_rule(s):
    if s is None:
        return None
    return re.sub(r"[ \t\n\r\f\v]+", " ", s.strip(" "))


def label_rule(s):
    return None if s is None else s.split("/", 1)[0]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(first_list_item("s").alias("a"), normalize_whitespace("s").alias("b"),
                    path_label("s").alias("c")).collect()
    assert [r["a"] for r in got] == [first_item_rule(v) for v in values]
    assert [r["b"] for r in got] == [whitespace_rule(v) for v in values]
    assert [r["c"] for r in got] == [label_rule(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-10**6, 10**6)), min_size=1, max_size=60, unique_by=lambda t: t[1]),
       st.integers(1, 6))
def test_dense_positions_for_any_layout(spark, rows, parts):
    df = spark.createDataFrame(rows, "g long, k long").repartition(parts)
    got = {(r["g"], r["k"]): r["position"] for r in dense_position(df, ["g"], ["k"], num_partitions=parts).collect()}
    for g in {g for g, _ in rows}:
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 8))
def test_draws_do_not_depend_on_partitioning(spark, parts):
    base = spark.range(200).select(F.col("id").cast("string").alias("k"))
    a = {r["k"]: r["u"] for r in base.select("k", uniform(42, "split", "k").alias("u")).collect()}
    b = {r["k"]: r["u"] for r in base.repartition(parts).select("k", uniform(42, "split", "k").alias("u")).collect()}
    assert a == b and all(0.0 <= v < 1.0 for v in a.values())


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.1, 0.2, 0.5, 0.7, 0.9])), min_size=1, max_size=40))
def test_auc_matches_pairwise_count(spark, rows):
    from atelier.operators.metrics import roc_auc
    df = spark.createDataFrame([(1, float(t), s) for t, s in rows], "g int, t double, s double")
    got = roc_auc(df, ["g"], "t", "s").first()["auc"]
    pos = [s for t, s in rows if t == 1]
    neg = [s for t, s in rows if t == 0]
    if not pos or not neg:
        assert got is None
    else:
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(got - wins / (len(pos) * len(neg))) < 1e-12

"""The class model: its word frequencies against a plain count, and learned classes of rare words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from atelier.llm import class_model


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


@pytest.fixture(scope="module")
def rows():
    # Made-up sentences: a frequent subject, verb and object, each followed or preceded by words that hardly recur.
    r = random.Random(3)
    name = lambda end: "".join(r.choice("bcdfgklm") + r.choice("aeiou") for _ in range(5)) + end
    texts = [" ".join(f"The {name('x')} {r.choice(['sees', 'hears'])} a {name('x')} ." for _ in range(30)) for _ in range(60)]
    return list(enumerate([*texts, None, "", " \n", "ÉCRIRE Écrire " * 3, texts[0], "a b a b"]))


@pytest.mark.parametrize("shared", [500_000, 8])
def test_word_frequencies_match_a_plain_count(spark, rows, monkeypatch, shared):
    """Also when nearly all words are joined instead of sent to every task."""
    monkeypatch.setattr(class_model, "SHARED", shared)
    df = spark.createDataFrame(rows, "id long, words string").selectExpr("id", "words", "'x' AS text", "0 AS n")
    found = {r.doc_id: r for r in class_model.score(df, df.id % 7 != 2, "id", "words").collect()}
    count = Counter(t for i, text in rows if i % 7 != 2 for t in _tokens(text))
    total = sum(count.values())
    for i, text in rows:
        tokens, got = _tokens(text), found[i]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(tokens), sum(t in count for t in tokens), total)
        assert got.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in tokens))
        assert got.score < 0
    assert len(found) == len(rows)


def test_joined_and_shared_words_score_alike(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    score = lambda: {r.doc_id: r.score for r in class_model.score(df, df.doc_id % 7 != 2).collect()}
    monkeypatch.setattr(class_model, "CLUSTERED", 4)
    whole = score()
    monkeypatch.setattr(class_model, "SHARED", 100)
    assert score() == pytest.approx(whole)


def test_rare_words_learn_their_class_from_their_neighbours(spark, monkeypatch):
    """Words with the same ending part by what stands around them."""
    monkeypatch.setattr(class_model, "CLUSTERED", 4)
    r = random.Random(5)
    name = lambda: "".join(r.choice("bcdfgklm") + r.choice("aeiou") for _ in range(6)) + "x"
    nouns, verbs = [name() for _ in range(300)], [name() for _ in range(300)]
    text = lambda: " ".join(f"the {r.choice(nouns)} will {r.choice(verbs)} ." for _ in range(50))
    rows = [(i, text()) for i in range(60)] + [(100, f"the {nouns[0]} will {verbs[0]} ."), (101, f"the {verbs[0]} will {nouns[0]} .")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in class_model.score(df, df.doc_id < 100).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 1

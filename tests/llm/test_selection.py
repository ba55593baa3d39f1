"""Source mixing, importance resampling and phrase mining against plain Python on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from atelier.llm import collocations, resampling, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, size string, n string, codes string"


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one source holds most of them; repeated, empty, missing and very long texts."""
    r = random.Random(5)
    words = ["red", "green", "blue", "é", "A1", "x" * 70, "y" * 64, "z" * 300, "New", "York", "\x1f", "日本"]
    out = [(i, " ".join(r.choice(words) + r.choice(["", "", "", ".", "\n", ","]) for _ in range(r.randint(0, 60))),
            r.choice(["en", "de", None]), "web" if i % 3 else r.choice(["a", "b", None, ""])) for i in range(400)]
    out += [(400, "New York " * 3000, "en", "a"), (401, None, "en", "web"), (402, "", None, None), (403, "w" * 200_000, "de", "b")]
    return [*out, out[7], (None, "no id here", None, None)]


def _sizes(rows):
    return [(i, len(re.findall(r"[^\x20\x09-\x0d]+", t or "")), s) for i, t, _, s in rows]


def test_sources_reach_their_targets(spark, rows):
    found = source_mix.mix(_frame(spark, rows)).collect()
    sizes = Counter()
    for _, n, s in _sizes(rows):
        sizes[s] += n
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, left, open_ = {}, Fraction(3 * sum(sizes.values()), 2), set(order)
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            break
        for s in full:
            target[s] = Fraction(2 * sizes[s])
            left -= target[s]
        open_ -= full
    target |= {s: level * weight[s] for s in open_}

    source = {i: s for i, _, _, s in rows}
    taken = Counter()
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(float(target[s])) and 0 <= r.taken <= 2 * r.size
        taken[s] += r.taken
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((i or -1, n) for i, n, _ in _sizes(rows))
    assert sum(taken.values()) == 3 * sum(sizes.values()) // 2
    assert all(abs(taken[s] - target[s]) <= source_mix.PART for s in order)


def test_mix_is_repeatable_and_takes_empty_tables(spark, rows):
    df = _frame(spark, rows)
    assert sorted(source_mix.mix(df).collect(), key=str) == sorted(source_mix.mix(df.repartition(7, "text")).collect(), key=str)
    assert source_mix.mix(df.limit(0)).count() == 0
    assert {r.taken for r in source_mix.mix(_frame(spark, [(1, None, None, None), (2, "", "en", "a")])).collect()} == {0}


def test_checksums_of_spans():
    data = np.random.default_rng(0).integers(0, 256, 300_000, np.uint8)
    starts = np.array([0, 5, 5, 100, 7, 0, 1000, 299_999])
    lengths = np.array([1, 63, 64, 65, 128, 4096, 250_001, 1])
    want = [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert resampling.span_crcs(data, starts, lengths).tolist() == want


def _features(text, longest):
    words = re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [zlib.crc32(b" ".join(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_follows_the_formula(spark, rows, longest):
    target = [(1, "New York, new york"), (2, None), (3, "Blue")]
    got = resampling.resample(_frame(spark, rows), spark.createDataFrame(target, "item_id long, text string"), buckets=100, longest=longest)
    s, t = (Counter(c % 100 for text in texts for c in _features(text, longest)[1]) for texts in ([r[1] for r in rows], [r[1] for r in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    want, able = [], []
    for i, text, _, _ in rows:
        n_words, crcs = _features(text, longest)
        weight = sum(gain[c % 100] for c in crcs)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, len(crcs), weight, score))
        if score is not None and n_words >= 20:
            able.append((-score, i))
    ranks = {i: k + 1 for k, (_, i) in enumerate(sorted(able)[:len(able) // 10])}
    found = got.collect()
    assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(want, key=str)
    assert {r.doc_id: r["rank"] for r in found if r["rank"]} == ranks


def test_resampling_empty_tables(spark, rows):
    df, none = _frame(spark, rows), spark.createDataFrame([], "text string")
    assert resampling.resample(df.limit(0), df).count() == 0
    assert resampling.resample(df, none).where("rank IS NOT NULL").count() > 0


def _phrases(rows, least, top):
    """Every phrase of up to four words, counted and scored as defined."""
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    key = (lang or "und", tuple(words[i:i + k]))
                    counts[key] = counts.get(key, 0) + 1
    able = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inner = {(lang, words[i:j]) for (lang, words), f in able.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
             if j - i < len(words) and 100 * f >= 80 * counts[lang, words[i:j]]}
    out = {}
    for (lang, words), a in able.items():
        if (lang, words) not in inner:
            cuts = [(2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words))
                    for l, r in [(counts[lang, words[:k]], counts[lang, words[k:]])]]
            score, _, l, r = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, k + 1, p.decode(), -a, l, r, totals[lang], -score) for lang, found in out.items()
            for k, (score, a, p, l, r) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("least, top", [(3, 1000), (30, 5)])
def test_phrases_match_a_full_count(spark, rows, least, top):
    # A made-up title that mostly occurs in full, so that its parts are left out.
    more = [(1000 + i, f"the old man and the sea {i} the old man said", "en", None) for i in range(40)]
    found = collocations.mine(_frame(spark, rows + more), least=least, top=top).collect()
    want = _phrases(rows + more, least, top)
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_phrases_of_empty_tables_and_chained_hashes(spark, rows):
    assert collocations.mine(_frame(spark, rows[:0])).count() == 0
    assert collocations.mine(_frame(spark, [(1, None, None, None)])).count() == 0
    want = spark.sql("SELECT xxhash64('en', 5L, -7L)").first()[0]
    seed = np.array([collocations.xxhash.xxh64_intdigest(b"en", 42)], np.uint64)
    once = collocations.hash_longs(np.array([5], np.uint64), seed)
    assert collocations.hash_longs(np.array([-7]).view(np.uint64), once).view(np.int64)[0] == want

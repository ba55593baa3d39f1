"""The corpus operators against plain Python on small rows made up here, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from atelier.llm import (class_model, decontamination, license_notices, main_text, near_duplicates, packing, personal_data,
                         quality, repeated_passages, warc)
from atelier.llm.components import components
from atelier.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words string"


def _sentence(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 8))) for _ in range(words))


LONG = _sentence(1, 120)
# Made-up texts: copies, a near copy, personal data, white space only, an unbroken long run, characters beyond ASCII.
TEXTS = [LONG, LONG, LONG.replace(" ", "  ", 3) + " end", None, "", " \n\t ", "a" * 3000, _sentence(2, 80),
         "Écrire à jo.ha@mail.example.com ou +1 (212) 555-0142 😀 puis 4111111111111111.\n" + _sentence(3, 70),
         _sentence(4, 60) + "\n" + _sentence(4, 60), "Word"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 2 else "en", "s", "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id " + LONG, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_repeated_bytes_go_and_first_ones_stay(docs, no_docs):
    found, seen = _by_id(repeated_passages.remove_repeats(docs)), set()
    seen.update(("no id " + LONG).encode()[s:s + 100] for s in range(len(LONG) + 6 - 99))  # a NULL id comes first
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        assert (found[i].n_bytes, found[i].n_removed) == (len(data), sum(gone))
        assert found[i].kept_sha256 == hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_archive_round_trip(spark, tmp_path):
    big = "<p>" + "x" * 1200 + "\r\n\r\nWARC/1.1\r\n</p>é"
    pages = spark.createDataFrame([(1, "http://a.example/x?y", big), (2, "http://b.example", big), (3, None, None), (4, "u\r\nv", ""), (None, "http://c.example", "é")],
                                  "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "w"))
    got = {(r.type, bytes(r.payload)) for r in warc.assemble(spark, str(tmp_path / "w")).collect()}
    assert got == {("response", big.encode()), ("revisit", b""), ("response", b""), ("response", "é".encode())}
    assert warc.assemble(spark, str(tmp_path / "w")).where("request IS NULL OR size(metadata) != 1").count() == 0


def test_main_text_by_host_vote(spark):
    page = "<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='post-{0}'><h1>Head &amp; {0}</h1><p>{1}<p>last</div><div class='box'>{2}</div><footer>f"
    rows = [(i, "http://h.example/a", page.format(i, "long text " * 20, "short")) for i in range(5)]
    rows += [(9, "http://h.example/b", page.format(9, "brief", "a misleading box " * 30)), (10, None, None), (11, "x", "<p")]
    text = {r.doc.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()}
    assert text[9] == "Head & 9\nbrief\nlast" and text[10] == text[11] == ""


def _main_text(page):
    parsed = main_text.parse(page)
    return main_text.text_at(parsed, [main_text.best_path(parsed)[0]])


def test_wrappers_named_after_a_sidebar_keep_their_text():
    # Made-up pages.
    body, menu = "<p>" + "long text " * 30 + "</p>", "<div class='sidebar'>Links</div>"
    want = ("long text " * 30).strip()
    for name in ("layout has-sidebar", "content-with-sidebar", "sidebar-layout"):
        assert _main_text(f"<body><div class='{name}'>{body}{menu}</div></body>").startswith(want)
        assert _main_text(f"<body><div class='{name}'><article><header class='entry-header'><h2>Head</h2></header>{body}</article>{menu}"
                          f"</div></body>") == f"Head\n{want}"
    comments = "<div class='comments'><article>" + "a reply " * 300 + "</article></div>"
    assert _main_text(f"<body><article>{body}</article>{comments}</body>") == want


def test_inline_adverts_are_left_out():
    # A made-up page.
    page = ("<article><p>One <span class='ad'>buy <span>this</span> now</span> two <a class='share'>Share</a><b class='lead'>three</b>"
            "<p>four <span class='sponsored-link'>never closed</p><p>five <i class='social-icon'/>six</p></article>")
    assert _main_text(page) == "One two three\nfour\nfive six"


def test_unclosed_quotes_stay_in_their_tag():
    # Deliberately broken markup, made up for the test.
    assert _main_text('<article><p>One.</p><div class="x>Two.</div><p>Three.</p></article>') == "One.\nTwo.\nThree."
    assert _main_text("""<article><p>One.</p><p title="a > b" lang='en'>Two "or" so.</p></article>""") == 'One.\nTwo "or" so.'


@pytest.mark.parametrize("page", ["<div class='a'>" * 60000 + "Text.", "<div>" * 30000 + "</x>" * 30000 + "Text.",
                                  "<section>" * 30000 + "<h1>" * 30000 + "Text."])
def test_time_grows_in_step_with_nesting(page):
    start = time.process_time()
    assert _main_text(page) == "Text."
    assert time.process_time() - start < 10  # well under a second on an idle machine; minutes if it grew with the square


def test_headline_and_lead_outside_the_body_text_are_kept():
    # Made-up pages.
    body = "long text " * 30
    parts = f"<h1>Head</h1><div class='lead'>Lead</div><div class='entry-content'><p>{body}</p></div>"
    want = f"Head\nLead\n{body.strip()}"
    assert _main_text(f"<body><article>{parts}</article><div class='box'>Box</div></body>") == want
    assert _main_text(f"<body><div class='post'>{parts}<div class='more'>More</div></div><div class='box'>Box</div></body>") == f"{want}\nMore"
    assert _main_text(f"<body><div class='box'>Box</div>{parts}<div class='box'>Box</div></body>") == want


def test_quality_counts(docs, no_docs):
    judged = quality.judge(docs, quality.learn_thresholds(docs))
    for r in judged.where("doc.doc_id IS NOT NULL").collect():
        words = _words(TEXTS[r.doc.doc_id])
        grams = list(zip(words, words[1:], words[2:]))
        hit = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(hit))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 7 in _by_id(kept) and 3 not in _by_id(kept)
    assert quality.keep_good(no_docs).count() == 0


def test_quality_limits_follow_the_group(spark):
    # Made-up texts: one source writes short words, the other long ones.
    def text(seed, low, high):
        r = random.Random(seed)
        return " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(low, high))) for _ in range(60))

    rows = [(i, text(i, *size), "en", source) for source, size in (("short", (3, 6)), ("long", (5, 13))) for i in range(220)]
    rows += [(999, text(999, 8, 10), "en", source) for source in ("short", "long")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {(r.doc_id, r.source) for r in quality.keep_good(df).collect()}
    assert (999, "long") in kept and (999, "short") not in kept and len(kept) == 441


def test_index_finds_all_occurrences():
    seq = np.random.default_rng(0).integers(0, 4, 500)
    index, phrases = FMIndex(seq, 4), np.array([[1, 2, 3], [2, 2, 0], [3, 0, 0]])
    lengths = np.array([3, 2, 1])
    for phrase, n, low, high in zip(phrases, lengths, *index.search(phrases, lengths)):
        want = [i for i in range(500 - n + 1) if (seq[i:i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(low, high))) == want


def test_benchmark_phrases(spark, docs):
    items = spark.createDataFrame([(1, LONG.upper()[:200]), (2, "word"), (3, None), (4, "--"), (None, "absent words")], "item_id long, text string")
    for block in (1 << 20, 100):  # several blocks give the same result
        found = {r.doc.doc_id: r for r in decontamination.find_phrases(docs, items, ["doc_id"], block_bytes=block).collect()}
        assert found[0]["items"] == ["1"] and found[10]["items"] == ["2"] and not found[7]["items"]
        assert TEXTS[0][found[0].spans[0].start:found[0].spans[0].end] in LONG[:200]
    assert {0, 1, 2, 10}.isdisjoint(_by_id(decontamination.drop_contaminated(docs, items)))


def test_class_model_prefers_known_order(spark, no_docs):
    rows = [(i, "der hund bellt laut\n" * 5 if i % 2 else "the dog barks loudly\n" * 5) for i in range(40)] + [(40, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scored = _by_id(class_model.score(df, df.doc_id >= 2))
    assert scored[0].score > scored[0].base_score and scored[0].n_known == scored[0].n_tokens == 21
    assert scored[40].n_tokens == 1 and class_model.score(no_docs, no_docs.doc_id > 0).count() == 0


def test_packing_fills_sequences(docs, no_docs):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.token_pieces(docs, ["doc_id"], path, max_tokens=64)
    rows = packing.pack(pieces, 64).collect()
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(rows) == pieces.count() and len(by_sequence) <= 1.1 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_license_notices_survive_edits(docs):
    notices = license_notices.Notices()
    text = f"{LONG} Released under\nthe MIT License. {LONG} released under the MIT license!"
    assert [text[a:b].lower().split() for _, _, a, b in notices.find(text)] == [["released", "under", "the", "mit", "license"]] * 2
    assert license_notices.find_notices(docs, ["doc_id"]).where("size(notices) > 0").count() == 0


def test_usual_license_wordings(no_docs):
    notices = license_notices.Notices()
    names = lambda text: [n[0] for n in notices.find(f"{LONG} {text} {LONG}")]
    gnu = license_notices._GNU
    wordings = {"Licensed under the MIT License": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0", "SPDX-License-Identifier: MIT": "MIT",
                "Released under CC0": "CC0-1.0", "GNU Lesser General Public License": "LGPL", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at http://mozilla.org/MPL/2.0/.": "MPL-2.0",
                gnu.format(name="Lesser General Public License", version="3"): "LGPL", gnu.format(name="General Public License", version="2"): "GPL-2.0"}
    assert {text: names(text) for text in wordings} == {text: [name] for text, name in wordings.items()}
    assert names("the license of the press, under the old MIT roof") == [] and notices.find("") == []
    assert license_notices.find_notices(no_docs, ["doc_id"]).count() == 0


def test_edited_full_license_text_is_aligned():
    words = license_notices.TEXTS[0][1].split()
    # Deliberately edited: other words at every ninth place, and a sentence put in between.
    edited = " ".join("Acme" if i % 9 == 4 else w for i, w in enumerate(words[:80] + "This sentence is new .".split() + words[80:]))
    (name, coverage, start, end), = license_notices.Notices().find(f"{LONG}\n{edited}\n{LONG}")
    assert name == "MIT" and 0.8 < coverage < 0.95 and start >= len(LONG) and end <= len(LONG) + len(edited) + 2


def test_near_duplicates_link_by_full_sets(spark, docs, no_docs):
    found = _by_id(near_duplicates.near_duplicates(docs))
    assert [found[i].component_id for i in (0, 1, 2, 3, 4, 7)] == [0, 0, 0, 3, 4, 7] and not found[1].kept
    left = _by_id(near_duplicates.drop_near_duplicates(docs))
    assert 0 in left and 1 not in left and near_duplicates.near_duplicates(no_docs).count() == 0


def test_longer_shingles_keep_edited_texts(spark):
    words = LONG.split()
    edited = " ".join(f"new{i}" if i % 20 == 10 else w for i, w in enumerate(words))  # 6 of 120 words differ
    shared = [len(np.intersect1d(*s)) / len(np.union1d(*s)) for s in (near_duplicates.shingle_sets([LONG, edited], n) for n in (2, 5))]
    assert shared[0] > 0.8 > shared[1]
    df = spark.createDataFrame([(1, LONG), (2, edited), (3, LONG)], "doc_id long, text string")
    assert set(_by_id(near_duplicates.drop_near_duplicates(df))) == {1, 2}
    assert set(_by_id(near_duplicates.drop_near_duplicates(df, 2))) == {1}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 101), (101, 100)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {i: 0 for i in range(31)} | {100: 100, 101: 100}


def test_personal_data_is_masked(docs, no_docs):
    text = _by_id(personal_data.mask(docs))[8].text
    assert text.startswith("Écrire à [EMAIL] ou [PHONE] 😀 puis [CARD].") and personal_data.mask(no_docs).count() == 0
    assert personal_data.base_spans("1.2.3.256 a@b 1.2.3.4@x.org") == [(0, 14, 27), (1, 14, 21)]

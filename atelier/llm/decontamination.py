"""Finding test phrases of benchmarks in training documents.

Every slice of training documents gets an FM-index over its words; all phrases
are searched in it at once. Words that no benchmark has can't be part of a
match, so the index leaves them out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts
from atelier.llm.fm_index import FMIndex
from atelier.sources.tables import read_table

WINDOW = 13
# Phrases sent to the tasks at once; more phrases make more passes over the documents in the same stage.
BLOCK_BYTES = 16 << 20

# Bytes outside words become spaces, A-Z lower case.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

_FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
           T.StructField("items", T.ArrayType(T.StringType())),
           T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                            T.StructField("end", T.LongType())])))]


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class Phrases:
    """The distinct windows of a block of benchmark items, as numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.word_ids: dict[bytes, int] = {}
        by_window: dict[tuple, set[str]] = {}
        for item, text in items:
            ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                by_window.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.items = list(by_window.values())
        self.lengths = np.array([len(w) for w in by_window], np.int64)
        self.windows = np.zeros((len(by_window), window), np.int64)
        for i, w in enumerate(by_window):
            self.windows[i, :len(w)] = w

    def hits(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, set[str]]]:
        """Per text: number of words, hit flag of each word (empty if none is), items found."""
        get, docs = self.word_ids.get, [words_of(t) for t in texts]
        sizes = np.array([len(d) for d in docs])
        out = [(int(n), np.zeros(0, bool), set()) for n in sizes]
        if not len(self.items) or not sizes.sum():
            return out
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])  # a separator after each text
        seq = np.zeros(starts[-1], np.int64)
        for d, at in zip(docs, starts):
            seq[at:at + len(d)] = [get(w, 0) for w in d]
        # Keep runs of known words that are long enough for some phrase, with one separator after each.
        edge = np.flatnonzero(np.diff(np.concatenate([[0], (seq > 0).astype(np.int8), [0]])))
        runs = edge.reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self.lengths.min()]
        if not len(runs):
            return out
        keep = np.zeros(len(seq) + 1, bool)
        delta = np.zeros(len(seq) + 2, np.int32)
        delta[runs[:, 0]] += 1
        delta[runs[:, 1] + 1] -= 1
        keep = np.cumsum(delta[:-2]) > 0
        place = np.flatnonzero(keep)
        index = FMIndex(seq[place], len(self.word_ids) + 1)
        low, high = index.search(self.windows, self.lengths)
        count = high - low
        if not count.sum():
            return out
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        at = place[index.locate(rows)]
        doc = np.searchsorted(starts, at, side="right") - 1
        for d in np.unique(doc):
            own = doc == d
            cover = np.zeros(sizes[d] + 1, np.int64)
            np.add.at(cover, at[own] - starts[d], 1)
            np.add.at(cover, at[own] - starts[d] + self.lengths[phrase[own]], -1)
            out[d] = (int(sizes[d]), np.cumsum(cover)[:-1] > 0, set().union(*(self.items[p] for p in np.unique(phrase[own]))))
        return out


def _spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of hit words as character offsets."""
    places = [m.span() for m in _WORD.finditer(text)]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).reshape(-1, 2)
    return [(places[a][0], places[b - 1][1]) for a, b in edge]


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about ``block_bytes``, each small enough for every task."""
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text")).where("text != ''")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for k in range(n):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).distinct().collect()]


def find_phrases(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item: str = "item_id",
                 window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Occurrences of benchmark windows in documents.

    Returns ``doc`` (the kept columns), ``n_words``, ``n_hit`` (words inside a
    window that a benchmark item has too), ``items`` (their ids as strings) and
    ``spans`` (character ranges to remove, merged). An item with fewer words than
    a window is one window. NULL and empty texts have no words; an item with a
    NULL id is listed as an empty string.
    """
    blocks = [Phrases(b, window) for b in _blocks(benchmark, item, text, block_bytes)]
    sc = docs.sparkSession.sparkContext
    shared = [sc.broadcast(b) for b in blocks]

    def work(texts: list[str | None]) -> list[list]:
        hits = shared[0].value.hits(texts)
        for more in shared[1:]:
            hits = [(n, a | b if len(a) and len(b) else a if len(a) else b, i | j)
                    for (n, a, i), (_, b, j) in zip(hits, more.value.hits(texts))]
        return [[n for n, _, _ in hits], [int(a.sum()) for _, a, _ in hits], [sorted(i) for _, _, i in hits],
                [_spans(t, a) if len(a) else [] for t, (_, a, _) in zip(texts, hits)]]

    return map_texts(docs, text, keep, _FIELDS, work)


# A document is contaminated if at least one in twenty of its words is hit.
CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words shared with benchmark windows, the items concerned, and whether it is contaminated."""
    found = find_phrases(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        F.expr(CONTAMINATED).alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their columns unchanged."""
    return find_phrases(docs, benchmark, docs.columns).where(~F.expr(CONTAMINATED)).select("doc.*")

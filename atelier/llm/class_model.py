"""Language-model scores from a class-based bigram model.

A word depends on the word before only through their classes: the class follows
from the class before, and the word from its class. Exchange clustering finds
the classes: each word moves to the class that makes the training text most
likely, over and over. The most frequent words move one by one. All others start
in a class of words that end alike, and then move together, as often as
``REFINEMENTS`` says: Spark gathers the classes around each word, and the word
takes the class that they suit best. Words that training lacks get the class of most rare words with
their ending.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts, saved
from atelier.sources.tables import read_table

# Words that move one by one, their classes, and the rounds for them and for all others.
CLUSTERED, CLASSES, ROUNDS, REFINEMENTS = 2000, 48, 5, 1
ENDINGS = 64
# The most frequent words, whose counts and classes go to every task (9 MB); those of all others are joined.
SHARED = 500_000
SMOOTHING = 0.1
GROUP_TOKENS = 2_000_000  # whose neighbours are gathered in one group of words

_END = CLASSES + ENDINGS  # the class of the end token, which also stands before the first word
_ALL = _END + 1
END_CODE = np.uint64(xxhash.xxh3_64_intdigest(b"\n")) | np.uint64(ENDINGS - 1)


class _Codes(dict):
    """64-bit codes of words; the lowest six bits tell their ending."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word) & ~(ENDINGS - 1) | xxhash.xxh32_intdigest(word[-2:]) % ENDINGS
        return code


_codes = _Codes()


def token_codes(text: str | None) -> np.ndarray:
    """Lower-cased words and one end token."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    out = np.empty(len(words) + 1, np.uint64)
    out[:-1] = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    out[-1] = END_CODE
    return out


@F.pandas_udf(T.BinaryType())
def _filled(classes: pd.Series, found: pd.Series) -> pd.Series:
    """Class bytes of a text, with the classes of its rare words put in their places."""
    def fill(data: bytes, places: np.ndarray | None) -> bytes:
        if places is None:
            return data
        out = np.frombuffer(data, np.uint8).copy()
        out[[p["at"] for p in places]] = [p["class"] for p in places]
        return out.tobytes()

    return pd.Series([fill(c, f) for c, f in zip(classes, found)], dtype=object)


def _joined(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), np.uint64)


def _counted(rows: DataFrame, column: str, keys: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """``key`` and ``n``: how often ``keys`` has each value over all rows, counted by slice before the shuffle."""
    def work(parts: list[bytes]) -> list[list]:
        key, n = np.unique(keys(parts), return_counts=True)
        rest = [None] * (len(parts) - 1)
        return [[key.view(np.int64), *rest], [n, *rest]]

    long = T.ArrayType(T.LongType())
    counted = map_texts(rows, column, ["row"], [T.StructField("key", long), T.StructField("n", long)], work, kind="binary")
    return counted.select(F.explode(F.arrays_zip("key", "n")).alias("x")).groupBy("x.key").agg(F.sum("x.n").alias("n"))


def exchange(pairs: np.ndarray, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """Assign words to classes; ``pairs[a, b]`` counts word ``b`` after word ``a``. Words come by frequency."""
    n = len(pairs)
    label = np.arange(n) % classes
    after, before = np.zeros((n, classes)), np.zeros((n, classes))
    for c in range(classes):
        after[:, c], before[:, c] = pairs[:, label == c].sum(axis=1), pairs[label == c].sum(axis=0)
    table = np.array([after[label == c].sum(axis=0) for c in range(classes)]).reshape(classes, classes)
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            old, self_ = label[w], pairs[w, w]
            a, b = after[w].copy(), before[w].copy()
            a[old] -= self_
            b[old] -= self_
            table[old] -= a
            table[:, old] -= b
            table[old, old] -= self_
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            own = np.diag(table)
            gain = (f(table + a) - f(table)).sum(axis=1) + (f(table + b[:, None]) - f(table)).sum(axis=0)
            gain += f(own + a + b + self_) - f(own + a) - f(own + b) + f(own)  # the class's own cell gets both
            gain -= f(rows + a.sum() + self_) - f(rows) + f(columns + b.sum() + self_) - f(columns)
            new = int(gain.argmax())
            table[new] += a
            table[:, new] += b
            table[new, new] += self_
            if new != old:
                label[w], moved = new, moved + 1
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return label


class Classes:
    """The class of each code: listed words have their own, others that of their ending."""

    def __init__(self, codes: np.ndarray, labels: np.ndarray, endings: np.ndarray | None = None):
        order = np.argsort(codes)
        self.codes, self.labels = codes[order], labels[order]
        self.endings = CLASSES + np.arange(ENDINGS) if endings is None else endings

    def of(self, codes: np.ndarray) -> np.ndarray:
        out = self.endings[(codes % np.uint64(ENDINGS)).astype(np.int64)]
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            known = self.codes[at] == codes
            out[known] = self.labels[at[known]]
        out[codes == END_CODE] = _END
        return out


def _column(table: pa.Table, name: str, kind=np.int64) -> np.ndarray:
    return table.column(name).to_numpy().astype(np.int64).view(kind)


def _table(seen: DataFrame) -> np.ndarray:
    """Smoothed counts of each class (column) after each class (row), from at most one row for each pair."""
    seen, table = seen.toArrow(), np.full(_ALL * _ALL, SMOOTHING)
    table[_column(seen, "key")] += _column(seen, "n")
    return table.reshape(_ALL, _ALL)


def _steps(classes: np.ndarray) -> np.ndarray:
    return np.append(_END, classes[:-1]).astype(np.int64) * _ALL + classes


_AROUND = [("word", np.dtype("<u8")), ("n", np.dtype("<u4")), ("slot", np.dtype("u1"))]


def _around(codes: np.ndarray, classes: Classes, fixed: np.ndarray, groups: int) -> list[dict]:
    """How often each word that isn't ``fixed`` has each class before it (slots from 0) and after it (from ``_ALL``), by group of words."""
    distinct, back = np.unique(codes, return_inverse=True)
    free = np.flatnonzero(~np.isin(distinct, fixed)[back])
    c = classes.of(distinct)[back]
    own = back[free] * (2 * _ALL)
    key, n = np.unique(np.concatenate([own + np.append(_END, c)[free], own + _ALL + c[free + 1]]), return_counts=True)
    word = distinct[key // (2 * _ALL)]
    group = ((word >> np.uint64(6)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    columns = [v[order].astype(kind) for v, (_, kind) in zip((word, n, key % (2 * _ALL)), _AROUND)]
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    return [{"group": int(group[order[a]]), "rows": b"".join(v[a:b].tobytes() for v in columns)}
            for a, b in zip(starts, np.append(starts[1:], len(order)))]


def best_classes(word: np.ndarray, slot: np.ndarray, n: np.ndarray, old: Classes, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words, their occurrences, and the class that suits the classes around each of them best.

    A word's own part is taken out of its present class before the comparison.
    """
    words, at = np.unique(word, return_inverse=True)
    before = slot < _ALL
    count = np.bincount(at[before], n[before], len(words))
    into, out = table.sum(axis=0), table.sum(axis=1)
    fit = np.log(np.concatenate([table / into, table.T / out])[:, :_END]).astype(np.float32)
    now = old.of(words)
    mine, other = now[at], slot % _ALL
    cell = np.where(before, table[other, mine], table[mine, other]) - n
    left = np.where(before, into[mine], out[mine]) - count[at]
    stay = np.bincount(at, n * np.log(np.maximum(cell, SMOOTHING) / np.maximum(left, SMOOTHING * _ALL)), len(words))
    best = np.empty(len(words), np.int64)
    order = np.argsort(at, kind="stable")
    for a in range(0, len(words), 8192):
        b = min(a + 8192, len(words))
        i = order[np.searchsorted(at[order], a):np.searchsorted(at[order], b)]
        sums = np.bincount((at[i] - a) * (2 * _ALL) + slot[i], n[i], (b - a) * 2 * _ALL).reshape(b - a, -1).astype(np.float32) @ fit
        sums[np.arange(b - a), now[a:b]] = stay[a:b]
        best[a:b] = sums.argmax(axis=1)
    return words, count.astype(np.int64), best


def _refined(learn: DataFrame, classes: Classes, fixed: np.ndarray, total: int) -> DataFrame:
    """``key``, ``n`` and ``class`` of every training word but the ``fixed`` ones, after all have moved once."""
    table = _table(_counted(learn, "codes", lambda parts: _steps(classes.of(_joined(parts)))))
    groups = 1 + total // GROUP_TOKENS
    shared = learn.sparkSession.sparkContext.broadcast((classes, fixed))
    dealt = T.ArrayType(T.StructType([T.StructField("group", T.LongType()), T.StructField("rows", T.BinaryType())]))

    def work(parts: list[bytes]) -> list[list]:
        return [[_around(_joined(parts), *shared.value, groups), *[None] * (len(parts) - 1)]]

    def move(rows: pa.Table) -> pa.Table:
        parts: list[list[np.ndarray]] = [[], [], []]
        for value in rows.column("rows"):
            data, at = value.as_py(), 0
            size = len(data) // sum(kind.itemsize for _, kind in _AROUND)
            for part, (_, kind) in zip(parts, _AROUND):
                part.append(np.frombuffer(data, kind, size, at))
                at += size * kind.itemsize
        word, n, slot = map(np.concatenate, parts)
        words, count, best = best_classes(word, slot.astype(np.int64), n.astype(np.int64), shared.value[0], table)
        return pa.table({"key": words.view(np.int64), "n": count, "class": best})

    around = map_texts(learn, "codes", ["row"], [T.StructField("dealt", dealt)], work, kind="binary").select(F.explode("dealt").alias("x"))
    return saved(around.select("x.*").groupBy("group").applyInArrow(move, "key long, n long, class long"), "classes")


def score(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all documents by a model of those where ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (each word by its smoothed frequency) and ``score`` (the class
    model), both log10 probabilities. NULL and empty texts are one end token.
    Without training documents all words are unknown.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    coded = map_texts(plain, "text", ["doc_id", "learn"], [T.StructField("codes", T.BinaryType())],
                      lambda texts: [[token_codes(t).tobytes() for t in texts]], after=_codes.clear)
    tokens = saved(coded.select("doc.*", "codes", F.monotonically_increasing_id().alias("row")), "tokens")
    learn = tokens.where("learn")
    counts = saved(_counted(learn, "codes", _joined), "counts")
    size, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # The least count in eighths of a power of two that leaves at most 500,000 words.
    level = F.floor(8 * F.log2("n"))
    levels, least, taken = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect(), 1 << 40, 0
    for found, number in levels:
        if (taken := taken + number) > SHARED:
            break
        least = found
    top = counts.where(level >= least).toArrow()
    by_count = np.lexsort((_column(top, "key"), -_column(top, "n")))
    top_codes, top_counts = _column(top, "key", np.uint64)[by_count], _column(top, "n")[by_count]
    words = top_codes[top_codes != END_CODE][:CLUSTERED]
    by_code = np.sort(words)

    def neighbours(parts: list[bytes]) -> np.ndarray:
        codes = _joined(parts)
        at = np.minimum(np.searchsorted(by_code, codes), len(by_code) - 1)
        both = (by_code[at] == codes)[:-1] & (by_code[at] == codes)[1:]
        return at[:-1][both] * len(by_code) + at[1:][both]

    pairs = np.zeros(len(words) ** 2)
    if len(words):
        found = _counted(learn, "codes", neighbours).toArrow()  # at most 4 million rows
        pairs[_column(found, "key")] = _column(found, "n")
    pairs = pairs.reshape(len(words), len(words))
    order = np.searchsorted(by_code, words)
    core = exchange(pairs[np.ix_(order, order)], CLASSES)
    classes, fixed = Classes(words, core), np.append(by_code, END_CODE)
    for _ in range(REFINEMENTS):
        placed = _refined(learn, classes, fixed, total)
        own = placed.where(level >= least).toArrow()
        classes = Classes(np.append(words, _column(own, "key", np.uint64)), np.append(core, _column(own, "class")))
    endings = np.zeros((ENDINGS, _ALL))
    rare = placed.where("n <= 2").groupBy(F.col("key").bitwiseAND(ENDINGS - 1).alias("ending"), "class").count().toArrow()
    endings[_column(rare, "ending"), _column(rare, "class")] = _column(rare, "count")
    endings[np.arange(ENDINGS), CLASSES + np.arange(ENDINGS)] += 0.5  # where no rare word has the ending
    classes.endings = endings.argmax(axis=1)

    order = np.argsort(top_codes)
    shared = spark.sparkContext.broadcast((classes, top_codes[order], top_counts[order]))
    complete = size <= SHARED

    def look_up(parts: list[bytes]) -> list[list]:
        classes, codes, counts = shared.value
        distinct, back = np.unique(_joined(parts), return_inverse=True)  # sorted words are looked up much faster
        at = np.minimum(np.searchsorted(codes, distinct), max(0, len(codes) - 1))
        found = codes[at] == distinct if len(codes) else np.zeros(len(distinct), bool)
        value = np.zeros(len(distinct))
        value[found] = np.log10(counts[at[found]] + 1)
        class_, out, end = classes.of(distinct).astype(np.uint8), [], 0
        for part in parts:
            end += len(part) // 8
            i = back[end - len(part) // 8:end]
            rest = i[:0] if complete else np.flatnonzero(~found[i])
            out.append((len(i), int(found[i].sum()), float(value[i].sum()), class_[i].tobytes(), rest, distinct[i[rest]].view(np.int64)))
        return [list(x) for x in zip(*out)]

    long = T.ArrayType(T.LongType())
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()), T.StructField("words", T.DoubleType()),
              T.StructField("classes", T.BinaryType()), T.StructField("at", long), T.StructField("key", long)]
    parts = saved(map_texts(tokens, "codes", ["doc_id", "learn", "row"], fields, look_up, kind="binary").select("doc.*", *[f.name for f in fields]), "looked-up")
    rest = parts.select("row", F.explode(F.arrays_zip("at", "key")).alias("x")).select("row", "x.*")
    more = (rest.join(placed.where(level < least), "key").groupBy("row")
            .agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_words"),
                 F.collect_list(F.struct("at", "class")).alias("found")))
    whole = saved(parts.drop("at", "key").join(more, "row", "left").select(
        "doc_id", "learn", "row", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("words") + F.coalesce("more_words", F.lit(0.0))).alias("words"), _filled("classes", "found").alias("classes")), "classed")

    follow = _table(_counted(whole.where("learn"), "classes", lambda parts: _steps(np.frombuffer(b"".join(parts), np.uint8))))
    sizes = placed.groupBy("class").agg((F.sum("n") + F.count(F.lit(1))).alias("n")).toArrow()
    room = np.ones(_ALL)  # tokens and distinct words of a class, and one unknown word
    room[_column(sizes, "class")] += _column(sizes, "n")
    listed = np.isin(top_codes, fixed)
    np.add.at(room, classes.of(top_codes[listed]), top_counts[listed] + 1)
    step = (np.log10(follow / follow.sum(axis=1, keepdims=True)) - np.log10(room)).ravel()

    def walk(parts: list[bytes]) -> list[list]:
        return [[float(step[_steps(np.frombuffer(p, np.uint8))].sum()) for p in parts]]

    kept = ["doc_id", "n_tokens", "n_known", "words"]
    scored = map_texts(whole, "classes", kept, [T.StructField("moves", T.DoubleType())], walk, kind="binary").select("doc.*", "moves")
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("words") - F.col("n_tokens") * float(np.log10(total + size + 1))).alias("base_score"), (F.col("words") + F.col("moves")).alias("score"))


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, by a checksum of its id, is held out from training."""
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score(read_table(spark, tables_dir, "documents"), ~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), *scored.columns[1:])

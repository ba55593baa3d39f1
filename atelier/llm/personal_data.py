"""Personal data in text: fixed patterns, and a skip-chain conditional random field for what they miss.

The patterns find clear cases. They miss, for example, a card number next to
another number. The field labels the tokens with digits or ``@`` of a document
together: neighbours are linked, and so are distant tokens of the same shape,
which therefore tend to get one label. Its weights come from the patterns'
own findings in a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts
from atelier.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Documents whose tokens train the field, and the longest of them in characters.
TRAIN_DOCS, TRAIN_CHARS = 4000, 50_000
MIN_PROBABILITY = 0.8
ROUNDS = 6
_FEATURES = 1 << 12

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses from left to right. Starting at each ``@`` keeps long texts linear."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        if domain := _DOMAIN.match(text, at + 1):
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    return found


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by start."""
    found = _emails(text)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern in ((2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            if m.end() - m.start() < 8:
                continue
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 8 <= len(digits) <= 15:
                found.append((kind, *m.span()))
    return found


def tokens(text: str) -> list[tuple[int, int]]:
    """Runs without white space that have a digit or ``@``, without punctuation at their ends."""
    found, at = [], _MARK.search(text)
    while at:
        start = at.start()
        while start and not text[start - 1].isspace():
            start -= 1
        space = _SPACE.search(text, at.end())
        stop = space.start() if space else len(text)
        core = text[start:stop]
        left = len(core) - len(core.lstrip(".,;:!?\"'#*$%&|<>[]{}="))
        right = len(core.rstrip(".,;:!?\"'#*$%&|<>[]{}="))
        found.append((start + left, start + right))
        at = _MARK.search(text, stop)
    return found


def _shape(token: str) -> str:
    """Digits keep their number, letters don't."""
    letters = re.sub("[A-Za-z\u0080-\U0010ffff]+", "a", token[:200])
    return re.sub("[0-9]+", lambda m: f"9{m.end() - m.start()}", letters)


class Graph:
    """Tokens of some texts with their features and links; label 0 is none, label k + 1 is kind k."""

    def __init__(self, texts: list[str]):
        self.spans, self.docs, shapes, chain, skip = [], [], [], [], []
        for d, text in enumerate(texts):
            last: dict[str, int] = {}
            for a, b in tokens(text):
                i, shape = len(self.spans), _shape(text[a:b])
                if i and self.docs[-1] == d and text[self.spans[-1][1]:a].strip(".,;:") in (" ", "  "):
                    chain.append((i - 1, i))
                if shape in last:  # each token is tied to the one before of its shape: as many links as tokens
                    skip.append((last[shape], i))
                last[shape] = i
                self.spans.append((a, b))
                self.docs.append(d)
                shapes.append(shape)
        self.links = [np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip)]
        general = [re.sub("9[0-9]+", "9", s) for s in shapes]
        h = lambda kind, s: xxhash.xxh32_intdigest(f"{kind}{s}") % _FEATURES
        self.features = np.array([(h("s", s), h("g", g), h("e", s[:1] + s[-1:])) for s, g in zip(shapes, general)], np.int64).reshape(-1, 3)


class SkipChainField:
    """Weights of token features and of linked labels, fitted piece by piece."""

    def __init__(self, texts: list[str], steps: int = 200, rate: float = 1.0):
        graph, n = Graph(texts), len(KINDS) + 1
        label = np.zeros(len(graph.spans), np.int64)
        by_doc = [base_spans(t) for t in texts]
        for i, ((a, b), d) in enumerate(zip(graph.spans, graph.docs)):
            label[i] = next((k + 1 for k, s, e in by_doc[d] if s < b and a < e), 0)
        self.weights = np.zeros((_FEATURES, n))
        target = np.eye(n)[label]
        for _ in range(steps if len(label) else 0):
            slope = target - np.exp(self._unary(graph))
            for f in graph.features.T:
                for k in range(n):
                    self.weights[:, k] += rate * np.bincount(f, slope[:, k], _FEATURES) / (1 + np.bincount(f, minlength=_FEATURES))
        share = (np.bincount(label, minlength=n) + 1) / (len(label) + n)
        self.pairs = []
        for links in graph.links:  # how much more often than by chance two labels are linked
            seen = np.full((n, n), 0.5)
            np.add.at(seen, (label[links[:, 0]], label[links[:, 1]]), 1)
            self.pairs.append(np.clip(np.log(seen / seen.sum() / np.outer(share, share)), -2, 2))

    def _unary(self, graph: Graph) -> np.ndarray:
        score = self.weights[graph.features].sum(axis=1)
        score -= score.max(axis=1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=1, keepdims=True))

    def marginals(self, graph: Graph) -> np.ndarray:
        """Label probabilities of all tokens after some rounds of message passing over both kinds of links."""
        unary = self._unary(graph)
        ways = [(x[:, 0], x[:, 1], p) for x, p in zip(graph.links, self.pairs)]
        ways += [(b, a, p.T) for a, b, p in ways]
        back = [2, 3, 0, 1]
        sent = [np.zeros((len(a), unary.shape[1])) for a, _, _ in ways]
        belief = unary
        for _ in range(ROUNDS):
            new = []
            for k, (a, _, pair) in enumerate(ways):
                cavity = belief[a] - sent[back[k]]
                m = np.logaddexp.reduce(cavity[:, :, None] + pair[None], axis=1) if len(a) else sent[k]
                new.append(0.5 * (m - m.max(axis=1, keepdims=True)) + 0.5 * sent[k] if len(a) else m)
            sent, belief = new, unary.copy()
            for (_, b, _), m in zip(ways, sent):
                np.add.at(belief, b, m)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def more_spans(self, texts: list[str], base: list[list[Span]]) -> list[list[Span]]:
        """Confident findings that don't touch the base ones; neighbours with one label are one span."""
        graph, found = Graph(texts), [[] for _ in texts]
        if not graph.spans:
            return found
        p = self.marginals(graph)
        for i in np.flatnonzero((p.argmax(axis=1) > 0) & (p.max(axis=1) >= MIN_PROBABILITY)):
            (a, b), d, kind = graph.spans[i], graph.docs[i], int(p[i].argmax()) - 1
            if any(s < b and a < e for _, s, e in base[d]):
                continue
            own = found[d]
            text = texts[d]
            if kind == 3 and own and own[-1][0] == 3 and text[own[-1][2]:a] == " " and text[a] != "+":
                own[-1] = (3, own[-1][1], b)
            else:
                own.append((kind, a, b))
        return found


def train_field(docs: DataFrame, text: str = "text") -> SkipChainField:
    """Fit the field on at most 4000 documents, chosen by a hash of their text, of at most 50,000 characters each."""
    marked = (docs.select(F.col(text).alias("text")).where((F.length("text") <= TRAIN_CHARS) & F.col("text").rlike("[0-9@]"))
              .withColumn("hash", F.xxhash64("text")))
    # Only hashes are sorted, so that no task sends more than its share of the texts.
    last = marked.select("hash").distinct().orderBy("hash").limit(TRAIN_DOCS).agg(F.max("hash")).first()[0]
    chosen = marked.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("text") if last is not None else None
    return SkipChainField(sorted(r[0] for r in chosen.collect()) if chosen else [])


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("start", T.LongType()),
                                   T.StructField("end", T.LongType())]))


def _finder(docs: DataFrame, text: str) -> Callable[[list[str | None]], tuple[list[list[Span]], list[list[Span]]]]:
    """A function for tasks that returns base and all spans of each text."""
    field = docs.sparkSession.sparkContext.broadcast(train_field(docs, text))  # a table of fixed size

    def find(texts: list[str | None]) -> tuple[list[list[Span]], list[list[Span]]]:
        texts = [t or "" for t in texts]
        base = [base_spans(t) if _MARK.search(t) else [] for t in texts]
        return base, [sorted(a + b) for a, b in zip(base, field.value.more_spans(texts, base))]

    return find


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``doc``, ``base`` (spans of the patterns) and ``spans`` (with those of the field), in code points.

    Both are sorted by kind and start. NULL and empty texts have none.
    """
    find = _finder(docs, text)
    return map_texts(docs, text, keep, [T.StructField("base", _SPANS), T.StructField("spans", _SPANS)], lambda t: list(find(t)))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of findings per document and where they are."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), ["doc_id"])
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc.doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first one's kind stands."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            out += text[done:start], f"[{KINDS[kind].upper()}]"
        done = max(done, end)
    return "".join(out) + text[done:]


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """All documents with their personal data masked; ``n_chars``, if there is one, follows the text."""
    find = _finder(docs, text)

    def work(texts: list[str | None]) -> list[list]:
        return [[t and masked(t, spans) for t, spans in zip(texts, find(texts)[1])]]

    done = map_texts(docs, text, docs.columns, [T.StructField("masked", T.StringType())], work)
    new = {text: F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return done.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])

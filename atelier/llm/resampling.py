"""Drawing documents that resemble a target text collection, by importance resampling.

Each feature (a run of words) falls into a bucket by its CRC-32. A bucket's gain
says how much more often the target has it than the corpus; a document's weight
is the sum over its features, and random noise turns the highest scores into a
draw without replacement.

CRC-32 is linear: a byte contributes a value that depends only on the byte and on
its distance from the end, and the length adds a constant. So the checksums of all
features of many texts are one table lookup and one XOR over each feature's span.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts, saved
from atelier.operators.sequence import dense_position
from atelier.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1  # words in a feature
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

BLOCK = 64  # distances in the table; longer spans are folded from blocks of this many bytes
_ONES = 0xFFFFFFFF
_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
_PLACE = np.array([zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for d in range(BLOCK) for b in range(256)], np.uint32)
# What a block's value becomes when another block follows, for each of its four bytes.
_NEXT = np.array([[zlib.crc32(bytes(BLOCK), (b << 8 * k) ^ _ONES) ^ _ONES for b in range(256)] for k in range(4)], np.uint32)

# Lower case for A-Z, a space for what isn't part of a word.
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)


def _moved(table: np.ndarray, value: np.ndarray) -> np.ndarray:
    return table[0][value & 255] ^ table[1][value >> 8 & 255] ^ table[2][value >> 16 & 255] ^ table[3][value >> 24]


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each non-empty span of ``data`` (bytes); spans may overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1])
    behind = np.repeat(first + lengths - 1, lengths) - place
    value = _PLACE[(behind & BLOCK - 1) << 8 | data[np.repeat(starts - first, lengths) + place]]
    long = lengths > BLOCK
    if not long.any():
        return np.bitwise_xor.reduceat(value, first) ^ _LENGTH[lengths]
    heads = behind & BLOCK - 1 == BLOCK - 1
    heads[first] = True
    at = np.flatnonzero(heads)
    value, block, span = np.bitwise_xor.reduceat(value, at), behind[at] // BLOCK, np.searchsorted(first, at, "right")
    table = _NEXT
    while block.any():  # join neighbouring blocks, then pairs of them, and so on
        odd = block & 1 == 1
        value[odd] = _moved(table, value[odd])
        block >>= 1
        at = np.flatnonzero(np.append(True, (span[1:] != span[:-1]) | (block[1:] != block[:-1])))
        value, block, span = np.bitwise_xor.reduceat(value, at), block[at], span[at]
        table = np.array([_moved(table, row) for row in table])
    constant = _LENGTH[np.minimum(lengths, BLOCK)]
    constant[long] = [zlib.crc32(bytes(n)) for n in lengths[long].tolist()]
    return value ^ constant


def text_features(texts: list[str | None], longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksums of all features, the text each belongs to, and the number of words of each text."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)]
    word = data != 32
    data = data[word | np.append(False, word[:-1])]  # one space after each word
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends[:-1] + 1)[:len(ends)]
    edges = np.flatnonzero(word[1:] & ~word[:-1])
    bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
    n_words = np.diff(np.searchsorted(edges, bounds))
    owner = np.repeat(np.arange(len(texts)), n_words)
    crcs, owners = [], []
    for more in range(longest):
        inside = owner[more:] == owner[:len(owner) - more] if len(owner) > more else np.zeros(0, bool)
        s = starts[:len(inside)][inside]
        crcs.append(span_crcs(data, s, ends[more:][inside] - s))
        owners.append(owner[:len(inside)][inside])
    return np.concatenate(crcs), np.concatenate(owners), n_words


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket; the driver gets one number per bucket."""
    def work(texts: list[str | None]) -> list[list]:
        n = np.bincount(text_features(texts, longest)[0] % buckets, minlength=buckets)
        seen, rest = np.flatnonzero(n), [None] * (len(texts) - 1)
        return [[seen, *rest], [n[seen], *rest]]

    many = T.ArrayType(T.LongType())
    found = map_texts(docs.select(F.col(f"`{text}`").alias("text"), F.lit(0).alias("k")), "text", ["k"],
                      [T.StructField("bucket", many), T.StructField("n", many)], work)
    rows = found.select(F.explode(F.arrays_zip("bucket", "n")).alias("x")).groupBy("x.bucket").agg(F.sum("x.n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares of target and corpus, rounded down."""
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS,
             longest: int = LONGEST, seed: int = SEED, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with at least ``min_words`` words are drawn; they have ranks from 1,
    by score and then by id, all others NULL. NULL and empty texts have no features and weight 0.
    Noise comes from the id, so rows with one id share theirs, and a row without id has no score and isn't drawn.
    An empty target or corpus counts every bucket alike.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, text, buckets, longest))

    def work(texts: list[str | None]) -> list[list]:
        crcs, owner, n_words = text_features(texts, longest)
        weight = np.zeros(len(texts), np.int64)
        np.add.at(weight, owner, gains[crcs % buckets])
        return [n_words, np.bincount(owner, minlength=len(texts)), weight]

    fields = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296)))
    found = map_texts(docs, text, [doc_id], fields, work).select(F.col("doc")[doc_id].alias("doc_id"), "n_words", "n_features", "weight")
    scored = saved(found.withColumn("score", F.col("weight") + noise)
                   .withColumn("_able", (F.col("n_words") >= min_words) & F.col("score").isNotNull())
                   .withColumn("_order", -F.col("score")), "scores")
    drawn = percent * scored.where("_able").count() // 100
    placed = dense_position(scored, ["_able"], ["_order", "doc_id"], "_place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("_able") & (F.col("_place") < drawn), F.col("_place") + 1).alias("rank"))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draw of documents that resemble the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

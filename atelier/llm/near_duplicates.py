"""Near-duplicate documents: MinHash bands propose pairs, odd sketches screen them, full shingle sets decide.

An odd sketch folds a document's MinHash values into a bitmap by flipping one
bit per value. Equal values cancel out in the XOR of two sketches, so its
population count tells high similarities apart from few bits.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts, saved
from atelier.llm.components import components
from atelier.sources.tables import read_table

PERCENT = 80
SHINGLE = 5  # words; shorter shingles also link texts that merely share common phrases
BANDS, ROWS = 36, 5  # a pair with 80 % in common shares no band once in a million times
SAMPLES, SKETCH_WORDS = 512, 16
# Differing bits that a pair with 80 % in common exceeds once in a million times; 169 is its mean.
MAX_BITS = 235

_RANDOM = np.random.default_rng(11)
_XOR = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_MULTIPLY = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


_hashes = _WordHashes()


def _forget_words() -> None:
    _hashes.clear()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str | None], size: int = SHINGLE) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct shingles; fewer words than a shingle form one."""
    out = []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change
        h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
        if len(h) >= size:
            s = h[:len(h) - size + 1].copy()
            for k in range(1, size):
                s = _mixed(s) + h[k:len(h) - size + 1 + k]
            out.append(np.unique(_mixed(s)))
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64) if words else h)
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row each."""
    flat = np.concatenate(sets)
    flat = (flat >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), SAMPLES), np.uint32)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat((flat ^ _XOR[k]) * _MULTIPLY[k], starts)
    return out


def _prints(texts: list[str | None], size: int) -> list[list]:
    """Set size, set digest, band keys and odd sketch of each text."""
    sets = shingle_sets(texts, size)
    some = [i for i, s in enumerate(sets) if len(s)]
    bands: list = [None] * len(sets)
    sketches: list = [None] * len(sets)
    if some:
        values = signatures([sets[i] for i in some]).astype(np.uint64)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
        for r in range(ROWS):
            keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, r:BANDS * ROWS:ROWS] + np.uint64(1))
        bit = _mixed(values + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(64 * SKETCH_WORDS)
        sketch = np.zeros((len(some), SKETCH_WORDS), np.uint64)
        rows = np.arange(len(some))
        for k in range(SAMPLES):
            sketch[rows, bit[:, k] >> np.uint64(6)] ^= np.uint64(1) << (bit[:, k] & np.uint64(63))
        for i, a, b in zip(some, keys.view(np.int64), sketch.view(np.int64)):
            bands[i], sketches[i] = a, b
    return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], bands, sketches]


_FIELDS = [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
           T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.ArrayType(T.LongType()))]


def _alike(a: Column, b: Column) -> Column:
    """Whether two sets can be similar enough by their sizes, and their sketches differ in few enough bits."""
    sizes = 100 * F.least(a["n"], b["n"]) >= PERCENT * F.greatest(a["n"], b["n"])
    return sizes & (sum((F.bit_count(a["bits"][i].bitwiseXOR(b["bits"][i])) for i in range(SKETCH_WORDS)), F.lit(0)) <= MAX_BITS)


def _similar(a: Column, b: Column) -> Column:
    """Whether the common part is at least 80 % of the union, which is both sizes less the common part."""
    return (100 + PERCENT) * F.size(F.array_intersect(a, b)) >= PERCENT * (F.size(a) + F.size(b))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(a, "a").join(b, "b").where(_similar(F.col("sa"), F.col("sb"))).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. A shingle has ``size`` words.

    Texts with equal sets are one member with the smallest id. Members that
    share a band first meet one member of the band, another in each band; that
    connects large groups without comparing all pairs. Then only members that are
    still in different components of a band are compared. Rows with one id count
    as one document. Empty and NULL texts have no links; a NULL id has neither
    links nor a component, and such rows are kept.
    """
    prints = saved(map_texts(docs, text, [doc_id], _FIELDS, lambda t: _prints(t, size), _forget_words).select(F.col("doc")[doc_id].alias("id"), *[f.name for f in _FIELDS]), "prints")
    linked = prints.where("id IS NOT NULL AND digest IS NOT NULL")
    first = linked.groupBy("digest").agg(F.min("id").alias("first"))
    members = (linked.join(first.withColumnRenamed("digest", "_d"), (F.col("digest") == F.col("_d")) & (F.col("id") == F.col("first")))
               .select("id", "bands", F.struct(F.col("n_shingles").alias("n"), F.col("sketch").alias("bits")).alias("sketch")))
    in_band = members.select("id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("id").alias("x"), F.max("id").alias("y"),
                                         F.min(F.xxhash64("id", "band")).alias("leader")).where("x != y")
    # Members of bands with more than one, with the band's leader: the least hash, so that bands differ in theirs.
    met = saved(in_band.join(shared.select("band", "leader"), "band")
                .withColumn("leads", F.xxhash64("id", "band") == F.col("leader")).drop("leader"), "bands")
    leaders = met.where("leads").select("band", F.col("id").alias("b"))
    sketch = saved(members.join(met.select("id").distinct(), "id").select("id", "sketch"), "sketches")
    pairs = (met.where("NOT leads").join(leaders, "band").where("id != b")
             .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())

    def screened(found: DataFrame) -> DataFrame:
        a, b = (sketch.select(F.col("id").alias(k), F.col("sketch").alias(f"s{k}")) for k in "ab")
        return found.join(a, "a").join(b, "b").where(_alike(F.col("sa"), F.col("sb"))).select("a", "b")

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(sketch.select("id"), "id", "left_semi")
    sets = saved(map_texts(texts, "text", ["id"], [T.StructField("shingles", T.ArrayType(T.LongType()))],
                           lambda t: [[s.view(np.int64) for s in shingle_sets(t, size)]], _forget_words)
                 .select("doc.id", "shingles").dropDuplicates(["id"]), "sets")
    links = saved(_confirmed(screened(pairs), sets), "links")
    part = components(links)

    # What is left: pairs of one band in different components, outside the band's largest component on one side.
    placed = met.select("band", "id").join(part, F.col("id") == F.col("node"), "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")).join(sketch, "id")
    counts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (counts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").select("band", F.col("top.component").alias("top")))
    open_ = saved(placed.join(largest, "band"), "open")
    # Sets are joined only to members with a likely partner, and pairs become rows only if their sets agree.
    def partner(x: str, y: str) -> Column:
        other = F.col(f"{x}.component") != F.col(f"{y}.component")
        once = (F.col(f"{y}.component") == F.col(f"{y}.top")) | (F.col(f"{x}.id") < F.col(f"{y}.id"))
        return (F.col(f"{x}.band") == F.col(f"{y}.band")) & other & once & _alike(F.col(f"{x}.sketch"), F.col(f"{y}.sketch"))

    outside = open_.where("component != top")
    with_set = lambda df, name: saved(df, "likely").join(sets, "id").alias(name)
    x = with_set(outside.alias("x").join(open_.alias("y"), partner("x", "y"), "left_semi"), "x")
    y = with_set(open_.alias("y").join(outside.alias("x"), partner("x", "y"), "left_semi"), "y")
    rest = (x.join(y, partner("x", "y") & _similar(F.col("x.shingles"), F.col("y.shingles")))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    part = saved(components(links.union(rest)), "components")

    where = first.join(part, F.col("first") == F.col("node"), "left").select(
        F.col("digest").alias("_d"), F.coalesce("component", "first").alias("component_id"))
    out = prints.select("id", "n_shingles", "digest").join(where, F.col("digest") == F.col("_d"), "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=2)


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """One document of each group, with its columns unchanged."""
    gone = saved(near_duplicates(docs, size=size).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct(), "copies")
    return docs.join(gone, docs.doc_id == gone._gone, "left_anti")

"""Removing passages that repeat anywhere in a corpus, by distributed prefix doubling.

A suffix array would tell which strings of 100 bytes occur twice, but only
equality up to that length matters, so ranks are enough: two positions have the
same rank for a length if the strings there are equal. Positions are ranked by
growing strings, and those that are unique drop out before the next round:

1. By 32 bytes. Of each string of 100 bytes one position is enough, the one
   with the least hash among its 69 places; equal strings pick the same place.
2. By all bytes of the strings that picked the place. Whatever equals an earlier
   stretch is settled here, which leaves the edges of repeated passages.
3. Every remaining start by 100 bytes: the pair of its rank for 50 bytes and
   the rank 50 bytes further on.

The ranks are 64-bit fingerprints taken from the text in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import saved
from atelier.sources.tables import read_table

LENGTH, SEED = 100, 32
BUCKET_BYTES = 16 << 20  # text for each group of fingerprints

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.dtype([("rank", "<u8"), ("more", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("many", "<u4")])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Fingerprints:
    """Hashes of any part of a byte string, from running sums."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                p = np.full(len(data) * 2 + 1, base, np.uint64)
                p[0] = 1
                _powers[k] = np.cumprod(p, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers[0][:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        back = _powers[1][:len(self.sums)]
        h = (self.sums[end] - self.sums[start]) * back[start]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks in both directions."""
    pad = np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)
    blocks = np.concatenate([x, pad]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def picked_places(data: np.ndarray, doc: int) -> np.ndarray:
    """The places that the strings of a text pick: rank by 32 bytes, rank of the whole stretch, first start, starts."""
    if len(data) < LENGTH:
        return np.zeros(0, _PLACE)
    prints = Fingerprints(data)
    seeds = prints.of(slice(0, len(data) - SEED + 1), slice(SEED, len(data) + 1))
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    place = _window_minimum((seeds >> bits << bits) | np.arange(len(seeds), dtype=np.uint64), LENGTH - SEED + 1)
    place = (place & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    many = np.diff(np.append(first, len(place)))
    out = np.empty(len(first), _PLACE)
    out["rank"], out["doc"], out["start"], out["many"] = seeds[place[first]], doc, first, many
    out["more"] = prints.of(first, first + many - 1 + LENGTH) + (many * 128 + place[first] - first).astype(np.uint64)
    return out


def _dealt(rows: np.ndarray, buckets: int) -> list[tuple[int, bytes]]:
    """Rows by bucket of their rank, column by column so that they compress."""
    bucket = rows["rank"] % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[part[0]]), b"".join(rows[name][part].tobytes() for name in _PLACE.names))
            for part in np.split(order, cuts) if len(part)]


def _gathered(table: pa.Table) -> np.ndarray:
    """All rows of a bucket, sorted by rank, second rank, document and start."""
    parts = []
    for data in table.column("rows"):
        data = data.as_py()
        n, at = len(data) // _PLACE.itemsize, 0
        part = np.empty(n, _PLACE)
        for name in _PLACE.names:
            part[name] = np.frombuffer(data, _PLACE[name], n, at)
            at += n * _PLACE[name].itemsize
        parts.append(part)
    rows = np.concatenate(parts)
    return rows[np.lexsort((rows["start"], rows["doc"], rows["more"], rows["rank"]))]


def _ranked(table: pa.Table) -> pa.Table:
    """Stretches that an earlier one equals (``open`` false), and those of which only a part may repeat (true)."""
    rows = _gathered(table)
    new_rank = np.concatenate([[True], rows["rank"][1:] != rows["rank"][:-1]])
    new = new_rank | np.concatenate([[True], rows["more"][1:] != rows["more"][:-1]])
    leader = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
    later = (rows["doc"] != leader["doc"]) | (rows["start"] != leader["start"])
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_rank))
    several = kinds[np.cumsum(new_rank) - 1] > 1
    keep = later | several
    rows = rows[keep]
    return pa.table({"id": rows["doc"], "start": rows["start"].astype(np.int64), "many": rows["many"].astype(np.int64), "open": ~later[keep]})


_RUNS = "id long, start long, many long, open boolean"
_DEALT = T.ArrayType(T.StructType([T.StructField("bucket", T.LongType()), T.StructField("rows", T.BinaryType())]))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _each(docs: DataFrame, work) -> DataFrame:
    """Deal out what ``work`` makes of each text and its ``id``, and rank it bucket by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(made: list[tuple[int, bytes]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b for b, _ in made], pa.int64()), pa.array([r for _, r in made], pa.binary())],
                                              names=["bucket", "rows"])
        for batch in batches:
            found, size = [], 0
            for row in zip(*batch.columns):
                found.append(work(*(v.as_py() for v in row)))
                size += len(found[-1])
                if size > 200_000:
                    yield packed(_dealt(np.concatenate(found), buckets))
                    found, size = [], 0
            if size:
                yield packed(_dealt(np.concatenate(found), buckets))

    buckets = work.buckets
    return docs.mapInArrow(run, "bucket long, rows binary").groupBy("bucket").applyInArrow(_ranked, _RUNS)


class _Picked:
    def __init__(self, buckets: int):
        self.buckets = buckets

    def __call__(self, doc: int, text: str | None) -> np.ndarray:
        return picked_places(_bytes(text), doc)


class _Starts(_Picked):
    """Every start of the open stretches, ranked by the pair of its two halves."""

    def __call__(self, doc: int, text: str | None, runs: list[dict]) -> np.ndarray:
        data, half = _bytes(text), LENGTH // 2
        runs = [(r["start"], r["many"]) for r in runs if r["open"] and r["start"] + r["many"] - 1 + LENGTH <= len(data)]
        if not runs:
            return np.zeros(0, _PLACE)
        prints = Fingerprints(data)
        at = np.unique(np.concatenate([np.arange(s, s + n) for s, n in runs]))
        out = np.empty(len(at), _PLACE)
        out["rank"], out["more"] = prints.of(at, at + half), prints.of(at + half, at + LENGTH)
        out["doc"], out["start"], out["many"] = doc, at, 1
        return out


_RESULT = [T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
           T.StructField("kept_sha256", T.StringType()), T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())))]


def removed_spans(size: int, runs: list[tuple[int, int]]) -> np.ndarray:
    """Merged byte ranges that the repeated strings with these starts cover."""
    edge = np.zeros(size + 1, np.int64)
    for start, many in runs:
        if start < size:
            edge[start] += 1
            edge[min(size, start + many - 1 + LENGTH)] -= 1
    covered = (np.cumsum(edge[:-1]) > 0).astype(np.int8)
    return np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).reshape(-1, 2)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: sizes, merged ``spans`` of bytes to remove, and the SHA-256 of what stays.

    A byte goes if a string of 100 bytes around it also starts earlier: in a
    document with a smaller id, or before in the same one. NULL and empty texts
    have no bytes. Rows that share an id are taken as copies of one document; a
    NULL id is the smallest.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id), F.lit(-2**63)).alias("id"), F.col(text).alias("text"))
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    listed = lambda df: df.groupBy("id").agg(F.collect_list(F.struct("start", "many", "open")).alias("runs"))
    stretches = listed(saved(_each(docs.select("id", "text"), _Picked(buckets)), "stretches"))
    texts = docs.select("id", "text")
    open_ = texts.join(stretches.where(F.exists("runs", lambda r: r["open"])), "id")
    starts = listed(saved(_each(open_.select("id", "text", "runs"), _Starts(buckets)), "starts").where("NOT open"))
    runs = stretches.withColumnRenamed("runs", "a").join(starts.withColumnRenamed("runs", "b"), "id", "left")
    settled = F.filter("a", lambda r: ~r["open"])
    runs = runs.select(F.col("id").alias("_id"), F.when(F.col("b").isNull(), settled).otherwise(F.concat(settled, F.col("b"))).alias("runs"))
    touched = saved(runs.where(F.size("runs") > 0), "runs")
    joined = docs.join(touched, docs.id == touched._id, "left").select("doc_id", "runs", "text")
    return _cut(joined)


def _cut(joined: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, runs, text in zip(*batch.columns):
                data, runs = _bytes(text.as_py()), runs.as_py()
                spans = removed_spans(len(data), [(r["start"], r["many"]) for r in runs]) if runs else np.zeros((0, 2), np.int64)
                digest, at = hashlib.sha256(), 0
                for a, b in spans:
                    digest.update(data[at:a])
                    at = b
                digest.update(data[at:])
                rows.append((doc.as_py(), len(data), int((spans[:, 1] - spans[:, 0]).sum()), len(spans), digest.hexdigest(), spans.tolist()))
            if rows:
                long = pa.int64()
                types = [long, long, long, long, pa.string(), pa.list_(pa.list_(long))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", *[f.name for f in _RESULT]]
    return joined.mapInArrow(run, T.StructType([joined.schema["doc_id"], *_RESULT]))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that occurred before."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))

"""Packing tokenised documents into sequences of a fixed length with little padding.

Best fit puts each document into the fullest sequence that still has room. All
documents of one length are interchangeable, and so are all gaps of one size, so
a sweep from the longest documents to the shortest matches whole classes: the
documents of a class go to the smallest gaps that hold them, in the order of
their ranks, which leaves smaller gaps for the next class. The number of classes
and of matches depends on the sequence length, not on the corpus. Spark counts
the classes, ranks the documents within them and places them.
"""

from __future__ import annotations

import bisect
import os
import re
import struct
import zlib
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts, saved
from atelier.sources.tables import read_table

MAX_TOKENS = 4096
END_ID = 1
RANK_BUCKET_ROWS = 100_000
_CACHED_WORDS = 1_000_000

_PIECES = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]))

# Separators that Python takes for white space and the tokenizer may not.
_CONTROL = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Token ids as little-endian 32-bit bytes; each distinct word is encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        # Tokens never span white space. Lower case first makes fewer distinct words; only a final sigma depends on its place.
        words = [None if _CONTROL.search(t) else (t if "Σ" in t else t.lower()).split() for t in texts]
        used = set().union(*(w for w in words if w))
        new = list(used.difference(self.known))
        if len(self.known) + len(new) > _CACHED_WORDS:  # words that recur stay
            self.known = {w: self.known[w] for w in used.intersection(self.known)}
        for word, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = self._bytes(e.ids)
        look = self.known.__getitem__
        return [b"".join(map(look, w)) if w is not None else
                self._bytes(self.tokenizer.encode(t, add_special_tokens=False).ids) for t, w in zip(texts, words)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, keep: list[str], tokenizer_path: str, text: str = "text",
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece of at most ``max_tokens`` ids: ``doc``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Each text ends with id 1; NULL and empty texts have only that.
    """
    end, size = END_ID.to_bytes(4, "little"), 4 * max_tokens

    def work(texts: list[str | None]) -> list[list]:
        out = []
        for ids in _tokenizer(tokenizer_path).encode([t or "" for t in texts]):
            ids += end
            out.append([(k, k * max_tokens, len(ids[a:a + size]) // 4, zlib.crc32(ids[a:a + size]))
                        for k, a in enumerate(range(0, len(ids), size))])
        return [out]

    pieces = map_texts(docs, text, keep, [T.StructField("pieces", _PIECES)], work)
    return pieces.select("doc", F.explode("pieces").alias("p")).select("doc", "p.*")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match length classes to gaps; ``counts`` has the number of documents of each length.

    Returns ``(length, first rank, documents, first sequence, offset)`` rows: so
    many documents of that length, from that rank on, go to consecutive
    sequences, each at that offset.
    """
    placed, sequences = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences with such a gap, as (first, number)
    sizes: list[int] = []

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                bisect.insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):  # no gap is large enough: open sequences and fill them with this class
                first, number = sequences, -(-left // (capacity // length))
                sequences += number
                size = capacity
            else:
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            used = min(number, left)
            placed.append((length, rank, used, first, capacity - size))
            leave(size - length, first, used)
            leave(size, first + used, number - used)
            rank, left = rank + used, left - used
    return placed


def pack(pieces: DataFrame, capacity: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``."""
    rows = saved(pieces.withColumn("_key", F.xxhash64(*pieces.columns)), "pieces")
    buckets = 1 + rows.count() // RANK_BUCKET_ROWS
    bucket = F.pmod("_key", F.lit(buckets))
    # A row's rank in its class: its place within a bucket of the class, after the earlier buckets.
    sizes = rows.groupBy("length", bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = saved(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "classes")
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}  # at most one row per length
    schema = "length long, _from long, _many long, _sequence long, _offset long"
    placed = F.broadcast(rows.sparkSession.createDataFrame(best_fit(counts, capacity), schema))
    place = Window.partitionBy("length", "_bucket").orderBy("_key")
    ranked = (rows.withColumn("_bucket", bucket).withColumn("_place", F.row_number().over(place) - 1)
              .join(sizes.drop("_n"), ["length", "_bucket"]).withColumn("_rank", F.col("_before") + F.col("_place")))
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_from") + F.col("_many"))
    found = ranked.alias("r").join(placed.alias("p"), (F.col("r.length") == F.col("p.length")) & inside)
    return found.select(*[F.col(f"r.`{c}`") for c in pieces.columns],
                        (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
                        F.col("_offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document goes."""
    packed = pack(token_pieces(docs, ["doc_id"], tokenizer_path))
    return packed.select("doc.doc_id", *packed.columns[1:])


def packed_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The packing of all documents; the vocabulary is in ``tokenizer_dir``, by default the folder ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")

"""Mining fixed phrases: runs of words that occur together more than their parts would suggest.

Only phrases whose shorter parts are frequent can be frequent. So a bit map of
fixed size, made from short fingerprints, tells for each length which phrases may
be frequent; it thins out the next length, and in the end only phrases on the maps
are counted exactly. The counts are then kept in two orders. In prefix order, each
phrase follows its own beginnings; in suffix order, its own endings. One pass along
each order finds the counts of all parts and extensions without looking any up, and
a merge of the two orders scores every phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts, saved
from atelier.session import raise_window_limit
from atelier.sources.tables import read_table

LONGEST = 4
LEAST = 30
ABSORBED_PERCENT = 80
TOP = 2000
MAP_BITS = 1 << 26  # 8 MB for each length, whatever the corpus size; a full map only thins out less
GROUP_TOKENS = 2_000_000  # whose phrases are counted in one group
_CHUNK = 1_000_000  # tokens counted at a time
_SEED = 42  # of Spark's xxhash64

_BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)


class _Codes(dict):
    """Spark's ``xxhash64`` of each word; 0 ends a piece of text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
            self[b"."] = 0
        self[word] = code = xxhash.xxh64_intdigest(word, _SEED)
        return code


def _tokens(texts: list[str | None]) -> list[list]:
    """The codes of each text's words, their number, and the distinct words of all texts in the first row."""
    codes, known = _Codes({b".": 0}), set()
    out = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower().translate(_BREAKS) + b"."
        words = data.replace(b".", b" . ").split()  # only spaces and tabs are left to split at
        known.update(words)
        out.append(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)).view(np.int64))
    known.discard(b".")
    return [out, [np.count_nonzero(c) for c in out], [[w.decode("utf-8", "surrogatepass") for w in known], *[None] * (len(texts) - 1)]]


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def hash_longs(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of 8-byte values with a seed each: chained, it equals Spark's ``xxhash64`` over several columns."""
    p1, p2, p3, p4, p5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                         0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    h = seeds + p5 + np.uint64(8)
    h = _turned(h ^ _turned(values * p2, 31) * p1, 27) * p1 + p4
    h = (h ^ h >> np.uint64(33)) * p2
    h = (h ^ h >> np.uint64(29)) * p3
    return h ^ h >> np.uint64(32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Runs of texts with about ``_CHUNK`` tokens: their codes, the place of each one's language, and the languages."""
    for batch in batches:
        langs, lists = batch.column(0).dictionary_encode(), batch.column(1)
        names = langs.dictionary
        ends = np.cumsum(lists.value_lengths().to_numpy())
        first = 0
        while first < len(lists):
            limit = _CHUNK + (ends[first - 1] if first else 0)
            last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
            part = lists.slice(first, last - first)
            codes = part.flatten().to_numpy().view(np.uint64)
            yield codes, np.repeat(langs.indices.slice(first, last - first).to_numpy(), part.value_lengths().to_numpy()), names
            first = last


def _phrase_keys(codes: np.ndarray, which: np.ndarray, names: pa.Array, maps: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: where phrases start, and their keys. Those with parts outside the ``maps`` are left out."""
    key = np.array([xxhash.xxh64_intdigest(x.encode(), _SEED) for x in names.to_pylist()], np.uint64)[which]
    inside = np.ones(len(codes), bool)
    for k in range(longest):
        last = max(0, len(codes) - k)
        key, inside = hash_longs(codes[k:], key[:last]), inside[:last] & (codes[k:] != 0)
        at = np.flatnonzero(inside)
        yield at, key[at]
        if k < len(maps):  # a longer phrase needs frequent phrases at its first and its second word
            inside &= maps[k][key >> np.uint64(6) & np.uint64(MAP_BITS // 64 - 1)] >> (key & np.uint64(63)) & np.uint64(1) == 1
            inside[:-1] &= inside[1:]
            inside[-1:] = False


def frequent_map(tokens: DataFrame, maps: list, least: int, groups: int) -> np.ndarray:
    """A bit map that has a bit for every phrase with ``least`` occurrences, and few others.

    Phrases have one word more than those of the last of ``maps``. Only 32 bits of a phrase's key are counted, in
    ``groups`` groups by its other bits: 4 bytes for each phrase of a chunk.
    """
    schema = T.StructType([T.StructField("part", T.LongType()), T.StructField("prints", T.ArrayType(T.IntegerType())), T.StructField("n", T.ArrayType(T.IntegerType()))])

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [m.value for m in maps]
        for chunk in _chunks(batches):
            *_, (_, key) = _phrase_keys(*chunk, known, len(known) + 1)
            found, n = np.unique((key >> np.uint64(32)) % np.uint64(groups) << np.uint64(32) | key & np.uint64(0xFFFFFFFF), return_counts=True)
            part = found >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
            offsets = pa.array(np.append(starts, len(part)).astype(np.int32))
            columns = [pa.array(part[starts].astype(np.int64)), *[pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (found.astype(np.uint32).view(np.int32), n.astype(np.int32))]]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def frequent(table: pa.Table) -> pa.Table:
        found, n = (pa.chunked_array([c.flatten() for c in table.column(name).chunks]).to_numpy() for name in ("prints", "n"))
        order = np.argsort(found)
        found, n = found[order], n[order]
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        slot = found[starts][np.add.reduceat(n.astype(np.int64), starts) >= least].astype(np.int64) & MAP_BITS - 1
        return pa.table({"at": slot >> 6, "bit": np.uint64(1) << (slot & 63).astype(np.uint64)}).cast(pa.schema([("at", pa.int64()), ("bit", pa.int64())]), safe=False)

    words = tokens.select("lang", "codes").mapInArrow(prints, schema).groupBy("part").applyInArrow(frequent, "at long, bit long")
    found = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most one row for each 64 bits of the map
    full = np.zeros(MAP_BITS // 64, np.uint64)
    full[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return full


def count_phrases(tokens: DataFrame, least: int, longest: int, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """``lang``, ``codes`` and ``f`` of all phrases of up to ``longest`` words that occur at least ``least`` times."""
    context = tokens.sparkSession.sparkContext
    groups = 1 + (tokens.agg(F.sum("n_words")).first()[0] or 0) // group_tokens
    maps: list = []
    for _ in range(longest):
        maps.append(context.broadcast(frequent_map(tokens, maps, least, groups)))
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("codes", T.ArrayType(T.LongType())), T.StructField("n", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [m.value for m in maps]
        for codes, which, names in _chunks(batches):
            for k, (at, key) in enumerate(_phrase_keys(codes, which, names, known, longest), 1):
                own = known[k - 1][key >> np.uint64(6) & np.uint64(MAP_BITS // 64 - 1)] >> (key & np.uint64(63)) & np.uint64(1) == 1
                _, first, n = np.unique(key[own], return_index=True, return_counts=True)
                at = at[own][first]
                phrases = codes[at[:, None] + np.arange(k)].view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([names.take(pa.array(which[at])), pa.ListArray.from_arrays(
                    pa.array(np.arange(0, len(phrases) + 1, k, np.int32)), pa.array(phrases)), pa.array(n)], names=schema.names)

    counted = tokens.select("lang", "codes").mapInArrow(run, schema).groupBy("lang", "codes").agg(F.sum("n").alias("f"))
    return saved(counted.where(F.col("f") >= least), "phrases")


def along(counts: DataFrame, order: Column, longest: int, name: str) -> DataFrame:
    """Add ``name``: the counts of the beginnings of each phrase in ``order``, the shortest first.

    ``counts`` must hold every beginning, so the last shorter phrase before a
    phrase is its beginning. Each range of the order starts with the last counts of the ranges
    before it, so no word's phrases need to meet in one task.
    """
    ranges = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(counts.withColumn("_key", order).repartitionByRange(ranges, "lang", "_key").withColumn("_range", F.spark_partition_id()), "ordered")
    sizes = range(1, longest)
    here = Window.partitionBy("_range").orderBy("lang", "_key").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    of_size = lambda k, value: F.when(F.size("_key") == k, value)
    ends = ranged.groupBy("_range").agg(*[F.max_by("f", of_size(k, F.struct("lang", "_key"))).alias(f"_{k}") for k in sizes])
    ends = ends.select(F.col("_range").alias("_r"), *[F.last(f"_{k}", ignorenulls=True).over(earlier).alias(f"_{k}") for k in sizes])
    found = [F.coalesce(F.last(of_size(k, F.col("f")), ignorenulls=True).over(here), F.col(f"_{k}")) for k in sizes]
    return (ranged.join(F.broadcast(ends), F.col("_range") == F.col("_r"))  # one row for each range
            .select(*counts.columns, F.array(*found).alias(name)))


def mine(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, lang: str = "lang", text: str = "text") -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases lie within pieces of text between punctuation marks or line ends. ``a``,
    ``l`` and ``r`` count the phrase, its first part and the rest, at the cut with the
    lowest score, 2,000,000 a / (l + r) rounded down. A phrase that mostly occurs inside
    a longer one is left out. ``n`` counts all words of the language. Rows without a language
    belong to ``und``; NULL and empty texts have no phrases. Each row counts, repeated ones too.
    """
    spark = docs.sparkSession
    many = T.ArrayType(T.LongType())
    fields = [T.StructField("codes", many), T.StructField("n_words", T.LongType()), T.StructField("words", T.ArrayType(T.StringType()))]
    named = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    tokens = saved(map_texts(named, "text", ["lang"], fields, _tokens).select("doc.lang", "codes", "n_words", "words"), "tokens")

    counts = count_phrases(tokens, least, longest)
    begins = along(counts, F.col("codes"), longest, "begins")
    ends = along(counts, F.reverse("codes"), longest, "ends").drop("f")
    parts = saved(begins.hint("merge").join(ends, ["lang", "codes"]).where(F.size("codes") > 1), "parts")
    # If most occurrences of a phrase lie in a longer one, they also lie in one that is a single word longer.
    absorbs = lambda side: (F.size("codes") > 2) & (100 * F.col("f") >= ABSORBED_PERCENT * F.get(side, F.size("codes") - 2))
    inner = F.array(F.when(absorbs("begins"), F.slice("codes", 1, F.size("codes") - 1)), F.when(absorbs("ends"), F.slice("codes", 2, F.size("codes") - 1)))
    absorbed = parts.select("lang", F.explode(F.array_compact(inner)).alias("codes"))
    cut = F.expr("""array_min(transform(sequence(1, size(codes) - 1), k -> struct(
        (2000000BD * f) div (begins[k - 1] + ends[size(codes) - k - 1]) as score, k, begins[k - 1] as l, ends[size(codes) - k - 1] as r)))""")
    scored = parts.join(absorbed, ["lang", "codes"], "left_anti").select("lang", "codes", F.col("f").alias("a"), cut.alias("cut")).select("lang", "codes", "a", "cut.l", "cut.r", "cut.score")

    raise_window_limit(spark, top)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = saved(scored.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= top).drop("_rank"), "best")
    used = first.select(F.explode("codes").alias("code")).distinct()
    spelled = (tokens.select(F.explode("words").alias("word")).withColumn("code", F.xxhash64("word"))
               .join(used, "code", "left_semi").dropDuplicates(["code"]))
    keys = ["lang", "codes", "a", "l", "r", "score"]
    phrases = (first.select(*keys, F.posexplode("codes").alias("at", "code")).join(spelled, "code").groupBy(*keys)
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    ranked = phrases.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
    totals = tokens.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return mine(read_table(spark, tables_dir, "documents"))

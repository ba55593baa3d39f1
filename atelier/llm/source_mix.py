"""Mixing sources to target weights by weighted fair queueing.

The shuffled documents of a source stand in a queue. A document's virtual finish
time is the number of words its source has sent by its end, divided by the
source's weight. In the order of these times all sources advance in proportion to
their weights, and one that runs dry leaves its share to the others, so the mix
is the beginning of that order, up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import saved
from atelier.operators.sequence import dense_position, prefix_sums
from atelier.sources.tables import read_table

WEIGHTS = (3, 1, 2)  # of the sources in alphabetical order, repeating
PERCENT = 150  # the budget, of all words
REPEATS = 2  # passes over a source at most
SEED = 17
# A longer document queues in parts of this many words, so that it can't put its source far off the target.
PART = 200


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = PERCENT,
                   repeats: int = REPEATS) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, by code point and NULL last. They share the
    budget by weight; none gets more than ``repeats`` times its size, and the others
    share what it leaves.
    """
    placed = dense_position(sizes.withColumn("_null", F.col("source").isNull()), [], ["_null", "source"], "_place")
    weight = F.element_at(F.array(*[F.lit(w).cast("long") for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    capped = (placed.withColumn("weight", weight).withColumn("_most", repeats * F.col("source_size"))
              .withColumn("_full", F.col("_most") / F.col("weight")))
    queue = saved(prefix_sums(capped, [], ["_full", "_place"], ["_most", "weight"]), "targets")
    words, all_weights = queue.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(1))).first()
    # If the sources that fill up first have their most, the others reach this level; the true level is the highest of these.
    level = (percent * words / 100 - F.col("before__most")) / (all_weights - F.col("before_weight"))
    highest = queue.agg(F.coalesce(F.max(level), F.lit(0.0))).first()[0]
    return queue.select("source", "source_size", "weight", F.least(F.col("_most").cast("double"), highest * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = PERCENT, repeats: int = REPEATS, seed: int = SEED,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` counts repeats. The mix has ``percent`` of all words, and each source is
    within about ``PART`` words of its target; only a document longer than that, or the last
    one of the mix, can be taken in part. The order depends on the seed and the rows alone. NULL and empty texts
    have size 0 and nothing is taken of them; NULL is a source of its own, and rows
    with one id, or none, count one by one.
    """
    rows = saved(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").cast("string").alias("source"),
                             word_count(F.col(f"`{text}`")).alias("size")).withColumn("_row", F.monotonically_increasing_id()), "sizes")
    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, percent, repeats)
                    .withColumnRenamed("source", "_source"), "targets")
    budget = percent * (targets.agg(F.sum("source_size")).first()[0] or 0) // 100

    shuffled = rows.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id"))
    queued = prefix_sums(shuffled, ["source"], ["_draw", "doc_id", "size"], ["size"]).join(
        targets, F.col("source").eqNullSafe(F.col("_source")))
    parts = F.greatest(F.ceil(F.col("size") / PART), F.lit(1)).cast("long")
    sent = queued.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), repeats * parts - 1)))
    within = PART * (F.col("_i") % parts)
    words = F.least(F.lit(PART), F.col("size") - within)
    before = F.floor(F.col("_i") / parts) * F.col("source_size") + F.col("before_size") + within
    sent = sent.select("_row", "doc_id", "size", "source_size", "target", "_draw", "_i", words.alias("_words"),
                       ((before + words) / F.col("weight")).alias("_finish"))
    served = prefix_sums(sent, [], ["_finish", "_draw", "doc_id", "size", "_i"], ["_words"])
    taken = F.greatest(F.least("_words", budget - F.col("before__words")), F.lit(0))
    return (served.groupBy("_row", "doc_id", "size", "source_size", "target").agg(F.sum(taken).cast("long").alias("taken"))
            .drop("_row"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mix(read_table(spark, tables_dir, "documents"))

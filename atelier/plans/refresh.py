"""Rebuilding Gold after a larger delivery without unsettling what was trained on the earlier one.

A painting keeps its split and a label keeps its index. Otherwise test
paintings could drift into training, and saved models would name wrong classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from atelier.functions.hashing import uniform
from atelier.operators import labels, sampling
from atelier.operators.sequence import dense_position
from atelier.plans import catalogue
from atelier.session import raise_window_limit
from atelier.sources import storage


def extend_vocabulary(earlier: DataFrame, found: DataFrame) -> DataFrame:
    """``earlier`` (``value``, ``idx``) and the values of ``found`` that it lacks, numbered on in ascending order, NULL first."""
    old = earlier.select(F.col("value").alias("_old"), F.lit(True).alias("_known"))
    new = found.select("value").join(old, F.col("value").eqNullSafe(F.col("_old")), "left").where("_known IS NULL").select("value")
    start = earlier.agg((F.coalesce(F.max("idx"), F.lit(-1)) + 1).alias("_start"))  # one row
    numbered = dense_position(new, [], ["value"], name="_at").join(F.broadcast(start))
    return earlier.select("value", "idx").unionByName(numbered.select("value", (F.col("_start") + F.col("_at")).cast("int").alias("idx")))


def keep_earlier_first(silver: DataFrame, earlier_gold: DataFrame, cap: int = catalogue.STYLE_CAP, seed: int = catalogue.SEED) -> DataFrame:
    """Per style ``min(n, cap)`` Silver rows with their ``previous_split``: paintings of the earlier Gold first, then others at random."""
    raise_window_limit(silver.sparkSession, 2 * cap)
    before = earlier_gold.select(F.col("phash").alias("_phash"), F.col("split").alias("previous_split"))
    marked = silver.join(before, F.col("phash").eqNullSafe(F.col("_phash")), "left").drop("_phash").checkpoint(eager=True)
    known = F.col("previous_split").isNotNull()
    # Each part is capped by itself, so at most twice the cap of a style is left to be ranked.
    parts = [sampling.cap_per_class(marked.where(part), "style", "phash", cap, seed) for part in (known, ~known)]
    order = Window.partitionBy("style").orderBy(known.desc(), uniform(seed, "cap", "phash"), F.col("phash").asc_nulls_first())
    return parts[0].unionByName(parts[1]).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= cap).drop("_rank")


def refresh_gold(raw: DataFrame, earlier_gold: DataFrame, earlier_vocabularies: dict[str, DataFrame],
                 cap: int = catalogue.STYLE_CAP, min_artist_rows: int = catalogue.MIN_ARTIST_ROWS) -> DataFrame:
    """Publish and return Gold of the delivery ``raw``, with each row's ``previous_split`` (NULL for new paintings).

    Paintings are told by ``phash``; NULL is a hash like any other. Known labels
    keep their index, even artists that have become rare. New ones are numbered
    on from there. Vocabularies and Gold are written as new versions, the
    vocabularies first, so a failure leaves the earlier ones as they are.
    Refreshing again with the same delivery changes no split and no index.
    """
    spark, run_id = raw.sparkSession, storage.new_run_id()
    root = storage.output_root(spark)
    kept = keep_earlier_first(catalogue.silver_frame(raw), earlier_gold, cap).checkpoint(eager=True)
    found = {
        "style": kept.select(F.col("style").alias("value")).distinct(),
        "genre": kept.select(F.col("primary_genre").alias("value")).distinct(),
        "artist": kept.groupBy(F.col("artist").alias("value")).count().where(F.col("count") >= min_artist_rows),
    }
    extended = {kind: extend_vocabulary(earlier_vocabularies[kind], values) for kind, values in found.items()}
    path = storage.publish_parquet(catalogue.vocabulary_table(extended), f"{root}/refreshed_vocabularies", run_id)
    published = spark.read.parquet(path)
    encoded = kept
    for kind, column in (("style", "style"), ("artist", "artist"), ("genre", "primary_genre")):
        encoded = labels.encode_labels(encoded, column, published.where(F.col("kind") == kind), f"{kind}_idx")
    split = F.coalesce("previous_split", sampling.split_column("phash", catalogue.SEED))
    gold = encoded.withColumn("split", split).select(*catalogue.GOLD_COLUMNS, "previous_split")
    return spark.read.parquet(storage.publish_parquet(gold, f"{root}/refreshed_gold", run_id))

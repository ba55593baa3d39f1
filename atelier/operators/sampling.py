"""Repeatable class caps, stratified samples and splits.

All randomness is ``uniform(seed, salt, key)``: a row's draw depends only on
the seed, the purpose and its key, never on partitioning or on how often the
plan is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions.hashing import uniform
from atelier.operators.sequence import dense_position
from atelier.session import raise_window_limit


# Draws are counted in this many equal steps per class.
DRAW_STEPS = 4096


def cap_per_class(df: DataFrame, by: str, key: str, cap: int = 3000, seed: int = 42, salt: str = "cap") -> DataFrame:
    """Keep a uniform random ``min(n, cap)`` rows of each class; small classes keep all rows.

    The kept rows are those with the ``cap`` smallest draws per class. Counting
    the draws of each class in equal steps tells at which step the cap is
    reached. Rows beyond it are dropped before anything is sorted, so a large
    class sends about ``cap`` rows and one step's share to the final window.
    """
    raise_window_limit(df.sparkSession, cap)
    drawn = df.withColumn("_u", uniform(seed, salt, key))
    step = F.floor(F.col("_u") * DRAW_STEPS)
    counts = drawn.groupBy(F.col(by).alias("_by"), step.alias("_step")).agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy("_by").orderBy("_step"))  # at most DRAW_STEPS rows per class
    last = (counts.withColumn("_n", so_far).where(F.col("_n") >= cap)
            .groupBy("_by").agg(F.min("_step").alias("_last")))
    near = (drawn.join(last, F.col(by).eqNullSafe(F.col("_by")), "left")
            .where(F.col("_last").isNull() | (step <= F.col("_last"))).drop("_by", "_last"))
    w = Window.partitionBy(by).orderBy(F.col("_u").asc(), F.col(key).asc_nulls_first())
    return near.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn", "_u")


def stratified_sample(df: DataFrame, by: str, fractions: dict | float, key: str, seed: int = 42,
                      salt: str = "sample") -> DataFrame:
    """Keep each row independently with its class's probability (a repeatable ``sampleBy``).

    ``fractions`` is one probability for every class or a map from class to
    probability; classes missing from the map are dropped.
    """
    u = uniform(seed, salt, key)
    if isinstance(fractions, (int, float)):
        return df.where(u < F.lit(float(fractions)))
    chain = None
    for cls, frac in fractions.items():
        cond = F.col(by).eqNullSafe(F.lit(cls))
        chain = F.when(cond, F.lit(float(frac))) if chain is None else chain.when(cond, F.lit(float(frac)))
    return df.where(u < chain.otherwise(F.lit(0.0)))


def split_column(key: str, seed: int = 42, fractions: tuple[float, float, float] = (0.8, 0.1, 0.1),
                 names: tuple[str, str, str] = ("train", "val", "test"), salt: str = "split") -> Column:
    """A split name per row: the first with probability ``fractions[0]``, and so on."""
    u = uniform(seed, salt, key)
    first = fractions[0]
    second = fractions[0] + fractions[1]
    return F.when(u < first, F.lit(names[0])).when(u < second, F.lit(names[1])).otherwise(F.lit(names[2]))


def stratified_split(df: DataFrame, key: str, seed: int = 42,
                     fractions: tuple[float, float, float] = (0.8, 0.1, 0.1), out: str = "split",
                     by: str | None = None, exact: bool = False) -> DataFrame:
    """Assign train, val or test.

    By default each row draws independently (one projection, no shuffle), so
    every class is split in proportion on average. With ``exact=True`` (and a
    class column ``by``) rows are numbered within their class in draw order
    and cut at ``floor(n * 0.8)`` and ``floor(n * 0.9)``, so every class gets
    exactly its share.
    """
    if not exact:
        return df.withColumn(out, split_column(key, seed, fractions))
    if by is None:
        raise ValueError("exact splits need the class column 'by'")
    drawn = df.withColumn("_u", uniform(seed, "split", key))
    placed = dense_position(drawn, [by], ["_u", key], name="_pos")
    sizes = placed.groupBy(F.col(by).alias("_by")).agg(F.count(F.lit(1)).alias("_n"))
    joined = placed.join(sizes, placed[by].eqNullSafe(sizes["_by"]), "inner")
    first = F.floor(F.col("_n") * fractions[0])
    second = F.floor(F.col("_n") * (fractions[0] + fractions[1]))
    name = (F.when(F.col("_pos") < first, F.lit("train")).when(F.col("_pos") < second, F.lit("val"))
            .otherwise(F.lit("test")))
    return joined.withColumn(out, name).drop("_u", "_pos", "_by", "_n")


def remainder(df: DataFrame, taken: DataFrame) -> DataFrame:
    """Whole-row set difference with duplicates removed (EXCEPT DISTINCT)."""
    return df.subtract(taken)


def union_tagged(parts: dict[str, DataFrame], column: str = "split") -> DataFrame:
    """Tag each input with its name and concatenate, keeping duplicates."""
    out = None
    for name, part in parts.items():
        tagged = part.withColumn(column, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out

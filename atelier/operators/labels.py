"""Label vocabularies: dense integer codes for class names, and lookups both ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.operators.sequence import dense_position



def build_vocabulary(df: DataFrame, column: str, value: str = "value", idx: str = "idx") -> DataFrame:
    """Number the distinct values of ``column`` from 0 in ascending order, NULL first.

    Strings order by code point, case-sensitive. Positions come from a
    range-partitioned numbering, never from a single-partition window.
    """
    distinct = df.select(F.col(column).alias(value)).distinct()
    return (dense_position(distinct, [], [value], name=idx)
            .select(value, F.col(idx).cast("int").alias(idx)))


def frequent_vocabulary(df: DataFrame, column: str, min_count: int, value: str = "value",
                        idx: str = "idx") -> DataFrame:
    """Like ``build_vocabulary`` but only for values with at least ``min_count`` rows (NULL is a value)."""
    frequent = (df.groupBy(F.col(column).alias(value)).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_count).select(value))
    return (dense_position(frequent, [], [value], name=idx)
            .select(value, F.col(idx).cast("int").alias(idx)))


def _join_small(df: DataFrame, small: DataFrame, cond: Column, how: str) -> DataFrame:
    """Join a vocabulary without a broadcast hint.

    Adaptive execution measures the materialised vocabulary and broadcasts it
    when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
    otherwise the join stays a shuffle join whose skewed keys AQE splits.
    """
    return df.join(small, cond, how)


def encode_labels(df: DataFrame, column: str, vocab: DataFrame, out: str, value: str = "value",
                  idx: str = "idx", unknown: int = -1) -> DataFrame:
    """Add the integer code of ``column``; values not in the vocabulary get ``unknown``.

    NULL matches a NULL vocabulary entry. Rows are never dropped.
    """
    v = vocab.select(F.col(value).alias("_v"), F.col(idx).alias("_i"))
    joined = _join_small(df, v, F.col(column).eqNullSafe(F.col("_v")), "left")
    return joined.withColumn(out, F.coalesce(F.col("_i"), F.lit(unknown)).cast("int")).drop("_v", "_i")


def decode_labels(df: DataFrame, idx_col: str, vocab: DataFrame, out: str, value: str = "value",
                  idx: str = "idx", underscores_to_spaces: bool = False,
                  default: str = "unknown") -> DataFrame:
    """Map an integer code back to its name; a missing entry or a NULL name gives ``default``."""
    name = F.col("_v")
    if underscores_to_spaces:
        name = F.regexp_replace(name, "_", " ")
    v = vocab.select(F.col(value).alias("_v"), F.col(idx).alias("_i"))
    joined = _join_small(df, v, F.col(idx_col) == F.col("_i"), "left")
    return joined.withColumn(out, F.coalesce(name, F.lit(default))).drop("_v", "_i")

"""Validation and profiling aggregations for a catalogue table.

Every profile is an aggregation that Spark combines map-side, so a value that
holds a third of all rows costs no more than any other. Reports are small
one-row DataFrames; nothing row-level reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_diff(spark: SparkSession, actual: T.StructType, expected: T.StructType) -> DataFrame:
    """Compare a schema with the declared one.

    Returns one row: ``schema_valid``, ``missing_columns``, ``type_mismatches``
    (column, expected, actual) and ``unexpected_columns``. Names compare exactly;
    order and nullability are ignored; unexpected columns do not invalidate.
    """
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = sorted(n for n in want if n not in have)
    mismatched = sorted((n, _sql_type(want[n]), _sql_type(have[n]))
                        for n in want if n in have and _sql_type(have[n]) != _sql_type(want[n]))
    unexpected = sorted(n for n in have if n not in want)
    schema = T.StructType([
        T.StructField("schema_valid", T.BooleanType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("type_mismatches", T.ArrayType(T.StructType([
            T.StructField("column", T.StringType()),
            T.StructField("expected", T.StringType()),
            T.StructField("actual", T.StringType())]))),
        T.StructField("unexpected_columns", T.ArrayType(T.StringType())),
    ])
    row = (not missing and not mismatched, missing, [list(m) for m in mismatched], unexpected)
    return spark.createDataFrame([row], schema)


def null_counts(df: DataFrame, columns: list[str] | None = None, only_positive: bool = True) -> DataFrame:
    """NULL count per column in one pass: rows ``(column, nulls)``.

    With ``only_positive`` columns without NULLs are left out. Empty strings are values.
    """
    columns = columns or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    long_form = counts.unpivot([], columns, "column", "nulls")
    return long_form.where(F.col("nulls") > 0) if only_positive else long_form


def duplicate_stats(df: DataFrame, key: str) -> DataFrame:
    """Total rows, distinct keys (NULL counting as one) and their difference."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("record_count"),
                        F.count(F.lit(1)).cast("bigint").alias("unique_" + key))
            .withColumn(f"duplicate_{key}_count", F.col("record_count") - F.col("unique_" + key)))


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Min, max and mean rounded half away from zero (as a double) per column, NULLs ignored."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
                 F.round(F.avg(F.col(c).cast("double")), 0).alias(f"avg_{c}")]
    return df.agg(*aggs)


def value_counts(df: DataFrame, column: str | Column, name: str, count_name: str = "rows") -> DataFrame:
    """Rows per distinct value, NULL included as its own value."""
    col = F.col(column) if isinstance(column, str) else column
    return df.groupBy(col.alias(name)).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


def count_distinct_values(column: str | Column, count_null: bool) -> Column:
    """Exact distinct count; with ``count_null`` a NULL is one more value."""
    col = F.col(column) if isinstance(column, str) else column
    if count_null:
        return F.count_distinct(F.struct(col.alias("v"))).cast("bigint")
    return F.count_distinct(col).cast("bigint")


def approx_distinct(column: str | Column, count_null: bool, lg_nominal_entries: int = 14) -> Column:
    """Mergeable distinct-count estimate from a theta sketch.

    The sketch is exact while a group has fewer than 2**lg_nominal_entries
    distinct values and has a relative standard error near
    1/sqrt(2**lg_nominal_entries) beyond that (0.8% at the default).
    """
    col = F.col(column) if isinstance(column, str) else column
    est = F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nominal_entries)), F.lit(0))
    est = est + F.coalesce(F.max((col.cast("string") == "").cast("int")), F.lit(0))  # sketches leave out empty text
    if count_null:
        est = est + F.max(col.isNull().cast("int"))
    return est.cast("bigint")


def count_where(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row of conditional counts; a NULL predicate does not count."""
    return df.agg(*[F.count_if(p).cast("bigint").alias(n) for n, p in predicates.items()])

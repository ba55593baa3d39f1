"""Row-level cleaning: lineage, exclusion, deduplication, parsing and range filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.text import first_list_item, normalize_whitespace, path_label


def add_lineage(df: DataFrame, source: str, version: str, run_id: str, timestamp: str) -> DataFrame:
    """Attach four constant lineage columns, equal on every row of one run."""
    return df.withColumns({
        "ingestion_timestamp": F.lit(timestamp),
        "source_dataset": F.lit(source),
        "schema_version": F.lit(version),
        "ingestion_id": F.lit(run_id),
    })


def with_style(df: DataFrame, path_col: str = "filename", name: str = "style") -> DataFrame:
    """Add the class label taken from the first path segment."""
    return df.withColumn(name, path_label(path_col))


def excluded_rows(subset: str | Column = "subset", value: str = "uncertain artist") -> Column:
    """True for rows the exclusion drops: the excluded value, or a NULL subset."""
    c = F.col(subset) if isinstance(subset, str) else subset
    return F.coalesce(c == F.lit(value), F.lit(True))


def exclude_value(df: DataFrame, column: str = "subset", value: str = "uncertain artist") -> DataFrame:
    """Drop rows equal to ``value``; rows with a NULL in ``column`` are dropped too.

    A plain inequality, so Parquet receives ``IsNotNull`` and ``NOT =`` as pushed filters.
    """
    return df.where(F.col(column) != F.lit(value))


def dedup_by_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Keep one row per ``key`` (all NULL keys form one group).

    The survivor is the smallest row by ``order_by`` then by every other
    column, ascending with NULL first and strings in code-point order, so the
    result does not depend on partitioning. It is computed as ``min(struct)``
    per key, which Spark pre-aggregates on the map side: a key that holds a
    third of all rows is reduced in every task before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    ordered = order_by + rest
    survivors = df.groupBy(key).agg(F.min(F.struct(*ordered)).alias("_s"))
    return survivors.select(*[F.col(f"_s.{c}").alias(c) if c != key else F.col(key) for c in df.columns])


def within_ranges(bounds: dict[str, tuple[int, int]]) -> Column:
    """True when every column lies in its inclusive bounds; NULL counts as outside."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & F.coalesce(F.col(c).between(lo, hi), F.lit(False))
    return cond


def filter_ranges(df: DataFrame, bounds: dict[str, tuple[int, int]]) -> DataFrame:
    """Keep rows whose columns all lie within inclusive bounds; NULL fails.

    Written as plain comparisons (a NULL comparison drops the row) so the
    bounds reach the Parquet scan as pushed filters.
    """
    cond = None
    for c, (lo, hi) in bounds.items():
        term = (F.col(c) >= lo) & (F.col(c) <= hi)
        cond = term if cond is None else cond & term
    return df.where(cond)


def conform(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select and order a layer's columns, dropping the rest."""
    return df.select(*columns)


def parse_labels(df: DataFrame) -> DataFrame:
    """Derive ``primary_genre`` from the genre list text and normalise artist spacing."""
    return df.withColumns({
        "primary_genre": first_list_item("genre"),
        "artist": normalize_whitespace("artist"),
    })

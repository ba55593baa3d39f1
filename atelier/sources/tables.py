"""Input tables and their declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw catalogue as delivered: nine columns, in this order.
RAW_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("phash", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("genre_count", T.IntegerType()),
    T.StructField("subset", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Columns whose NULLs the Bronze audit reports.
REQUIRED_COLUMNS = ["filename", "artist", "phash", "width", "height", "subset"]

LINEAGE_COLUMNS = ["ingestion_timestamp", "source_dataset", "schema_version", "ingestion_id"]
BRONZE_COLUMNS = RAW_COLUMNS + ["styles"] + LINEAGE_COLUMNS

SILVER_COLUMNS = ["filename", "style", "artist", "primary_genre", "description", "phash",
                  "width", "height", "genre_count", "subset"]
GOLD_COLUMNS = [c for c in SILVER_COLUMNS if c != "subset"] + [
    "style_idx", "artist_idx", "genre_idx", "split"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "") -> DataFrame:
    """Read a headered CSV with a declared schema; doubled quotes escape quotes.

    Values that do not parse as the declared type become NULL (permissive mode),
    so a bad integer never fails the load; the audit counts such NULLs.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", null_value).option("mode", "PERMISSIVE").csv(path))


def read_csv_text(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Read CSV files with their header's names and every value as text, white space and line breaks included.

    Files are read whole, because a quoted value may contain line breaks. With a ``null_value`` that no text has, empty text stays apart from NULL.
    """
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", null_value).csv(path))


def read_manifest(spark: SparkSession, path: str, schema: T.StructType, split: str | None = None,
                  array: bool = False) -> DataFrame:
    """Read a manifest of JSON Lines, or of one JSON array per file with ``array``, and optionally keep one split."""
    df = spark.read.schema(schema).option("multiLine", array).json(path)
    return df.where(df.split == split) if split is not None else df


def read_image_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Image files of a folder (recursively) as ``(path, modification_time, length, content)``.

    This is Spark's ``binaryFile`` source, the same shape as the ``image_files``
    table; decoding happens later, per image, inside the image jobs. Paths are
    made relative to ``folder`` so they match catalogue file names.
    """
    root = folder.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.regexp_replace("path", "^.*?" + re.escape(root.split("://")[-1]), "").alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length", "content")

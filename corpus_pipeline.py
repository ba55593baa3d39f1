"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Its
result is written as Parquet and read again for the next stage, so a stage can
be rerun alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from atelier.llm import decontamination, near_duplicates, packing, personal_data, quality
from atelier.llm.common import saved
from atelier.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the limits of their language and source."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without substantial passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document piece in the training sequences."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

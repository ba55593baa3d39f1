"""Loading CSV deliveries by their own headers, with an account of every value that doesn't fit.

Each value is read as text and then cast, so a value of the wrong type costs
neither its row nor its text: it becomes NULL, is counted by column, and its row is
set aside with the original text. The CSV files are read once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.sources import storage
from atelier.sources.tables import RAW_SCHEMA, read_csv_text

log = logging.getLogger(__name__)

REPORT = "delivery string, column string, position int, declared_position int, rows long, failed long, nulls long"


def typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns by name, with their types, and ``unfit``: the text of values that didn't fit, by column.

    A column that the delivery lacks is NULL, and other columns are left out. ``unfit`` is NULL if everything fits.
    """
    def value(field: T.StructField) -> Column:
        return F.col(f"`{field.name}`").try_cast(field.dataType) if field.name in text.columns else F.lit(None).cast(field.dataType)

    present = [f for f in schema if f.name in text.columns]
    failed = F.filter(F.array(*[F.struct(F.lit(f.name).alias("name"), F.when(value(f).isNull(), F.col(f"`{f.name}`")).alias("text")) for f in present]),
                      lambda x: x["text"].isNotNull()) if present else F.array().cast("array<struct<name:string,text:string>>")
    return text.select(*[value(f).alias(f.name) for f in schema], F.when(F.size(failed) > 0, F.map_from_entries(failed)).alias("unfit"))


def load_delivery(spark: SparkSession, folder: str, delivery: str, schema: T.StructType = RAW_SCHEMA, null_value: str = "") -> DataFrame:
    """Load the CSV files of ``folder``, which share a header, and publish them as ``deliveries/<delivery>``.

    Returns one row for each declared column: its ``position`` in the header (NULL if missing) and in the schema, both from 1, the
    loaded ``rows``, the values that ``failed`` their type, and the ``nulls`` after loading. Rows with
    failed values are also published under ``quarantine``, and a header in another order is logged.
    """
    text = read_csv_text(spark, folder, null_value)
    seen = Observation(delivery)
    names = schema.names
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(n).isNull()).alias(f"nulls {i}") for i, n in enumerate(names)],
              *[F.count_if(F.element_at("unfit", n).isNotNull()).alias(f"failed {i}") for i, n in enumerate(names)]]
    root = storage.output_root(spark)
    path = storage.publish_parquet(typed(text, schema).observe(seen, *counts), f"{root}/deliveries/{delivery}")
    storage.publish_json_rows(spark.read.parquet(path).where("unfit IS NOT NULL"), f"{root}/quarantine/deliveries/{delivery}")
    place = {name: i + 1 for i, name in enumerate(text.columns)}
    if [n for n in text.columns if n in names] != [n for n in names if n in place]:
        log.warning("delivery %s has its columns in another order: %s", delivery, text.columns)
    found = seen.get
    return spark.createDataFrame([(delivery, name, place.get(name), i + 1, found["rows"], found[f"failed {i}"], found[f"nulls {i}"])
                                  for i, name in enumerate(names)], REPORT)

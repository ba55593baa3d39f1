"""Helpers shared by the corpus operators: tables between steps and Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.session import ensure_checkpoint_dir

SLICE_BYTES = 8 << 20


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the folder that all machines share."""
    return f"{ensure_checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps don't repeat the work, survive lost executors, and Spark knows
    the real size of the table when it chooses a join.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of rows with about ``limit`` bytes of text each, as (first row, texts)."""
    start, size, run = 0, 0, []
    for i, value in enumerate(texts):
        text = value.as_py()
        run.append(text)
        size += len(text) if text else 0
        if size >= limit:
            yield start, run
            start, size, run = i + 1, 0, []
    if run:
        yield start, run


def _return_memory() -> None:
    """Give freed memory back to the machine, which the idle Python process would otherwise keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def map_texts(df: DataFrame, text: str, keep: list[str], fields: list[T.StructField],
              work: Callable[[list[str | None]], list[list]], after: Callable[[], None] | None = None, kind: str = "string") -> DataFrame:
    """Run ``work`` over slices of whole texts (or bytes, by ``kind``); the result has ``doc`` (the kept columns) and ``fields``.

    ``work`` takes the texts of a slice and returns one list of values for each
    field. The kept columns stay in a struct, so their names can't clash. ``after``
    runs at the end of each task: Spark keeps idle Python processes for later jobs, and caches would stay in them.
    """
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
                       F.col(f"`{text}`").cast(kind).alias("text"))
    schema = T.StructType([packed.schema["doc"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        try:
            for batch in batches:
                kept = batch.column(0)
                for start, run_texts in slices(batch.column(1)):
                    made = work(run_texts)
                    columns = [pa.array(v, types.field(i + 1).type) for i, v in enumerate(made)]
                    yield pa.RecordBatch.from_arrays([kept.slice(start, len(run_texts)), *columns],
                                                     names=[f.name for f in schema])
        finally:
            if after:
                after()
            _return_memory()

    return packed.mapInArrow(run, schema)

"""Training examples from delivered manifests: loading, setting incomplete ones aside, and leaks between splits.

A delivery has manifests, each one JSON array of entries, and the image files
that the entries name. Entries are resolved and checked without their images;
only complete examples are joined with image bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.operators import images as kernels
from atelier.plans.images import SIZE, SPLITS, float_lists, probe_udf
from atelier.sources import storage
from atelier.sources.pictures import plain_images
from atelier.sources.tables import read_table

ENTRY = ("id long, split string, filename string, mask string, top_source string, hidden_source string, alpha double, "
         "top_style_idx int, top_artist_idx int, top_genre_idx int, hidden_style_idx int, hidden_artist_idx int, hidden_genre_idx int")
HEATMAPS_PER_BATCH = 64


def _is_array() -> F.Column:
    """Whether ``content`` is one complete JSON array with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), F.col("content"), F.lit("]"))) == 1
    return F.coalesce(F.json_array_length("content").isNotNull() & alone, F.lit(False))


def broken_manifests(manifests: DataFrame) -> DataFrame:
    """``path`` and ``modification_time`` of manifests that aren't one complete JSON array."""
    return manifests.where(~_is_array()).select("path", "modification_time")


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """The entries of all complete manifests, each id once.

    Of entries with one id, the last counts: by the manifest's modification
    time, then its path, then the place in the array. Entries without an id are
    all kept. An element that isn't an object is an entry without values.
    """
    # Elements are parsed one by one, so that a malformed one doesn't void its manifest.
    found = (manifests.where(_is_array())
             .select("modification_time", "path", F.posexplode(F.from_json("content", "array<string>")).alias("place", "json"))
             .select(F.struct("modification_time", "path", "place").alias("at"), F.from_json("json", ENTRY).alias("entry")))
    last = found.where("entry.id IS NOT NULL").groupBy("entry.id").agg(F.max_by("entry", "at").alias("entry"))
    return last.select("entry").union(found.where("entry.id IS NULL").select("entry")).select("entry.*")


def _file(folder: str, name: str) -> F.Column:
    return F.concat(F.lit("synthetic/"), F.col("split"), F.lit(f"/{folder}/"), F.col(name))


def checked_entries(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Entries with the paths of their files and ``reason``, which is NULL for complete ones."""
    probed = files.select("path", F.coalesce(probe_udf()("content")["format"], F.lit("")).alias("format"))
    composite = probed.select(F.col("path").alias("composite_path"), F.col("format").alias("_composite"))
    mask = probed.select(F.col("path").alias("mask_path"), F.col("format").alias("_mask"))
    named = entries.withColumns({"composite_path": _file("composite", "filename"), "mask_path": _file("mask", "mask")})
    reason = (F.when(F.col("id").isNull(), "no id")
              .when(~F.coalesce(F.col("split").isin(*SPLITS), F.lit(False)), "unknown split")
              .when(F.col("_composite").isNull(), "composite missing").when(F.col("_composite") == "", "composite unreadable")
              .when(F.col("_mask").isNull(), "mask missing").when(F.col("_mask") != "png", "mask unreadable"))
    return (named.join(composite, "composite_path", "left").join(mask, "mask_path", "left")
            .withColumn("reason", reason).drop("_composite", "_mask"))


@F.arrow_udf(T.ArrayType(T.FloatType()))
def heatmap_target(masks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each mask as 224 x 224 floats, row by row: 1.0 where the nearest mask pixel is above 127."""
    def target(content: bytes) -> np.ndarray:
        px = kernels.to_grey(kernels.decode(content))[..., 0]
        rows, columns = ((2 * np.arange(SIZE) + 1) * n // (2 * SIZE) for n in px.shape)
        return (px[np.ix_(rows, columns)] > 127).astype(np.float32).ravel()

    for batch in masks:
        for start in range(0, len(batch), HEATMAPS_PER_BATCH):  # a target is 200 kB
            yield float_lists(np.stack([target(c) for c in batch.slice(start, HEATMAPS_PER_BATCH).to_pylist()]))


def labelled_examples(complete: DataFrame, files: DataFrame) -> DataFrame:
    """Complete entries with their composite, the labels of the top image, and the heatmap target."""
    content = lambda name: files.select(F.col("path").alias(f"{name}_path"), F.col("content").alias(f"_{name}"))
    joined = complete.join(content("composite"), "composite_path").join(content("mask"), "mask_path")
    return joined.select("id", "split", "filename", F.col("_composite").alias("composite"), F.col("top_style_idx").alias("style"),
                         F.col("top_artist_idx").alias("artist"), F.col("top_genre_idx").alias("genre"),
                         F.lit(1.0).cast("float").alias("hidden"), heatmap_target("_mask").alias("heatmap"))


def load_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled examples of all splits; broken manifests and incomplete entries go to the quarantine folder."""
    manifests, files = (read_table(spark, tables_dir, t) for t in ("example_manifests", "example_files"))
    masks = F.col("path").contains("/mask/")
    files = files.where(~masks).unionByName(plain_images(files.where(masks)))  # composites are delivered unchanged
    quarantine = f"{storage.output_root(spark)}/quarantine"
    storage.publish_json_rows(broken_manifests(manifests), f"{quarantine}/manifests")
    checked = checked_entries(manifest_entries(manifests), files).checkpoint()
    storage.publish_json_rows(checked.where("reason IS NOT NULL"), f"{quarantine}/examples")
    return labelled_examples(checked.where("reason IS NULL"), files)


def leaking_sources(entries: DataFrame) -> DataFrame:
    """Sources that examples of two or more splits use, with the number of examples in each."""
    used = (entries.where(F.col("id").isNotNull() & F.col("split").isin(*SPLITS))
            .select("split", F.explode(F.array_distinct(F.array("top_source", "hidden_source"))).alias("source")).where("source IS NOT NULL"))
    counts = used.groupBy("source").agg(*[F.count_if(F.col("split") == s).alias(f"{s}_examples") for s in SPLITS])
    return counts.where(sum((F.col(f"{s}_examples") > 0).cast("int") for s in SPLITS) >= 2)


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source paintings that would leak between training and evaluation data."""
    return leaking_sources(manifest_entries(read_table(spark, tables_dir, "example_manifests")))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SPLIT_LEAKAGE_SQL = """
WITH m AS (SELECT path, modification_time, TRY_CAST(content AS JSON) AS j FROM example_manifests),
e AS (SELECT path, modification_time, unnest(range(json_array_length(j)::BIGINT)) AS place, j FROM m WHERE json_type(j) = 'ARRAY'),
f AS (SELECT path, modification_time, place, json_extract(j, '$[' || place || ']') AS x FROM e),
g AS (SELECT TRY_CAST(x->>'id' AS BIGINT) AS id, x->>'split' AS split, x->>'top_source' AS a, x->>'hidden_source' AS b,
             path, modification_time, place FROM f),
l AS (SELECT * FROM g WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY modification_time DESC, path DESC, place DESC) = 1),
u AS (SELECT id, split, a AS source FROM l UNION SELECT id, split, b FROM l)
SELECT source, count(*) FILTER (split = 'train') AS train_examples, count(*) FILTER (split = 'val') AS val_examples,
       count(*) FILTER (split = 'test') AS test_examples
FROM u WHERE source IS NOT NULL AND split IN ('train', 'val', 'test') GROUP BY source HAVING count(DISTINCT split) >= 2"""

"""The catalogue layers: raw rows to Bronze, Silver and Gold, with their audits.

Bronze keeps every delivered row and adds the style label and lineage. Silver
excludes unlabelled rows, keeps one row per perceptual hash, parses the
primary genre, normalises artist spacing and keeps plausible image sizes, in
that order (the order changes the result: a hash group whose survivor is too
small disappears). Gold caps each style, encodes labels as dense integers and
splits each style 80/10/10.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.text import first_list_item, normalize_whitespace, path_label
from atelier.operators import clean, labels, quality, sampling
from atelier.operators.sequence import replicate
from atelier.sources import storage
from atelier.sources.tables import (GOLD_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS,
                                    SILVER_COLUMNS, read_table)

log = logging.getLogger(__name__)

SOURCE_DATASET = "art-catalogue"
SCHEMA_VERSION = "1.0"
SIZE_BOUNDS = {"width": (200, 10000), "height": (200, 10000)}
EXCLUDED_SUBSET = "uncertain artist"
STYLE_CAP = 3000
MIN_ARTIST_ROWS = 10
SEED = 42
TIE_BREAK = ["filename", "artist", "genre", "description", "width", "height", "genre_count", "subset"]


# ---------------------------------------------------------------- frames

def load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered catalogue, as stored."""
    return read_table(spark, tables_dir, "artworks")


def raw_columns(df: DataFrame) -> DataFrame:
    """The nine declared raw columns, in order. A missing one is NULL, and values of another type are cast where they can be."""
    types = {f.name: f.dataType for f in df.schema}
    return df.select(*[(F.col(f.name) if types[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(f.name)
                       if f.name in types else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])


def bronze_frame(raw: DataFrame, run_id: str, timestamp: str, source: str = SOURCE_DATASET) -> DataFrame:
    """Raw columns unchanged, the style label as ``styles``, then lineage. No row is removed."""
    with_style = raw_columns(raw).withColumn("styles", path_label("filename"))
    return clean.add_lineage(with_style, source, SCHEMA_VERSION, run_id, timestamp)


def silver_stages(raw: DataFrame, passing: Callable[[str, DataFrame], DataFrame] = lambda stage, df: df) -> dict[str, DataFrame]:
    """The Silver steps on raw catalogue rows; returns the frame after each step.

    ``passing`` gets each step's name and frame and returns the frame that the next step reads.
    """
    base = raw_columns(raw)
    included = passing("excluded", clean.exclude_value(base, "subset", EXCLUDED_SUBSET))
    deduped = passing("deduplicated", clean.dedup_by_key(included, "phash", TIE_BREAK))
    parsed = clean.parse_labels(clean.with_style(deduped))
    silver = passing("silver", clean.conform(clean.filter_ranges(parsed, SIZE_BOUNDS), SILVER_COLUMNS))
    return {"excluded": included, "deduplicated": deduped, "silver": silver}


def silver_frame(raw: DataFrame) -> DataFrame:
    return silver_stages(raw)["silver"]


def capped_frame(silver: DataFrame, cap: int = STYLE_CAP, seed: int = SEED) -> DataFrame:
    """Per style, a uniform random ``min(n, cap)`` of the Silver rows (keyed by phash).

    The cap reads its input twice (draw counts, then rows), so the Silver plan
    is checkpointed first rather than deduplicated again. Jobs reading a published Silver layer can call
    ``sampling.cap_per_class`` on the scan directly.
    """
    return sampling.cap_per_class(silver.checkpoint(eager=True), "style", "phash", cap, seed, salt="cap")


def vocabularies(kept: DataFrame, min_artist_rows: int = MIN_ARTIST_ROWS) -> dict[str, DataFrame]:
    """Style, genre and frequent-artist vocabularies of the kept rows: ``(value, idx)``.

    The three are numbered once and checkpointed together, because encoding
    and the CSV exports each read them again.
    """
    built = {
        "style": labels.build_vocabulary(kept, "style"),
        "genre": labels.build_vocabulary(kept, "primary_genre"),
        "artist": labels.frequent_vocabulary(kept, "artist", min_artist_rows),
    }
    table = vocabulary_table(built).checkpoint(eager=True)
    return {kind: table.where(F.col("kind") == kind).select("value", "idx") for kind in built}


def gold_frames(silver: DataFrame, cap: int = STYLE_CAP, seed: int = SEED,
                min_artist_rows: int = MIN_ARTIST_ROWS) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Gold rows and the vocabularies used to encode them.

    The capped rows feed three vocabularies and the encoding, so they are
    checkpointed once (written to the shared checkpoint folder) instead of
    recomputing the deduplication and the cap for every branch.
    """
    kept = capped_frame(silver, cap, seed).checkpoint(eager=True)
    return encode_and_split(kept, vocabularies(kept, min_artist_rows), seed)


def gold_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_frames(silver_frame(load_raw(spark, tables_dir)))[0]


def vocabulary_table(vocab: dict[str, DataFrame]) -> DataFrame:
    """The three vocabularies as ``(kind, value, idx)`` rows."""
    out = None
    for kind in ("style", "genre", "artist"):
        part = vocab[kind].select(F.lit(kind).alias("kind"), "value", "idx")
        out = part if out is None else out.unionByName(part)
    return out


def quality_report(spark: SparkSession, bronze: DataFrame, run_id: str, timestamp: str,
                   delivered: T.StructType, source: str = SOURCE_DATASET) -> DataFrame:
    """One nested row profiling the Bronze catalogue; ``delivered`` is the schema that the raw table came with.

    Scalars come from one aggregation pass; the style and subset distributions
    from two small group-bys. The schema check reads only metadata.
    """
    check = quality.schema_diff(spark, delivered, RAW_SCHEMA)
    content = RAW_COLUMNS + ["styles"]
    scalars = bronze.agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        quality.count_distinct_values("phash", True).alias("unique_phash_count"),
        F.min("width").alias("min_width"), F.max("width").alias("max_width"),
        F.round(F.avg(F.col("width").cast("double")), 0).alias("avg_width"),
        F.min("height").alias("min_height"), F.max("height").alias("max_height"),
        F.round(F.avg(F.col("height").cast("double")), 0).alias("avg_height"),
        quality.count_distinct_values("artist", False).alias("unique_artists"),
        quality.count_distinct_values("styles", True).alias("unique_styles"),
        F.count_if(F.col("genre_count") > 1).cast("bigint").alias("multi_genre_entries"),
        quality.count_distinct_values("genre", True).alias("unique_genre_strings"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_null_{c}") for c in content])

    def positive_map(cols: list[str]) -> F.Column:
        entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"_null_{c}").alias("v")) for c in cols])
        return F.map_from_entries(F.filter(entries, lambda e: e["v"] > 0))

    scalars = scalars.withColumns({"required_column_violations": positive_map(REQUIRED_COLUMNS),
                                   "null_counts": positive_map(content)})
    # One pass for both distributions: grouping sets over (styles) and (subset).
    dist = (bronze.groupingSets([["styles"], ["subset"]], "styles", "subset")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.grouping_id().alias("_g")))
    label = F.when(F.col("_g") == 1, F.col("styles")).otherwise(F.col("subset"))
    dists = dist.agg(
        F.sort_array(F.collect_list(F.when(F.col("_g") == 1, F.struct(
            label.alias("value"), F.col("rows"))))).alias("style_distribution"),
        F.sort_array(F.collect_list(F.when(F.col("_g") == 2, F.struct(
            label.alias("value"), F.col("rows"))))).alias("subset_distribution"))
    parts = [dists, check.select(F.struct("schema_valid", "missing_columns", "type_mismatches",
                                          "unexpected_columns").alias("schema_validation"))]
    row = scalars.withColumn("_one", F.lit(1))
    for part in parts:  # each part is a single aggregated row
        row = row.join(part.withColumn("_one", F.lit(1)), "_one")
    return row.select(
        F.lit(run_id).alias("ingestion_id"), F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(source).alias("source_dataset"), F.lit(timestamp).alias("ingestion_timestamp"),
        "record_count", "schema_validation",
        F.coalesce("required_column_violations", F.create_map().cast("map<string,bigint>"))
        .alias("required_column_violations"),
        F.struct(
            "record_count",
            F.coalesce("null_counts", F.create_map().cast("map<string,bigint>")).alias("null_counts"),
            (F.col("record_count") - F.col("unique_phash_count")).alias("duplicate_phash_count"),
            "unique_phash_count",
            F.struct("min_width", "max_width", "avg_width", "min_height", "max_height",
                     "avg_height").alias("dimensions"),
            "unique_artists", "unique_styles", "style_distribution", "multi_genre_entries",
            "unique_genre_strings", "subset_distribution").alias("data_quality"))


# ---------------------------------------------------------------- jobs that publish layers

def ingest_metrics() -> dict[str, F.Column]:
    """What a Bronze write reports of its rows as they pass. Distinct counts are exact up to some 16,000 values and close beyond."""
    distinct = {"phashes": ("phash", True), "artists": ("artist", False), "styles": ("styles", True), "genre_strings": ("genre", True)}
    return ({"record_count": F.count(F.lit(1)), "multi_genre_entries": F.count_if(F.col("genre_count") > 1)}
            | {f"{name}_{side}": getattr(F, name)(side) for side in ("width", "height") for name in ("min", "max", "mean")}
            | {f"approx_unique_{name}": quality.approx_distinct(*args) for name, args in distinct.items()}
            | {f"nulls_{c}": F.count_if(F.col(c).isNull()) for c in (*RAW_COLUMNS, "styles")})


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw catalogue, derive ``styles``, attach lineage and publish Bronze.

    Validation reports and never blocks: the schema check reads metadata, and all
    counts are taken from the rows while they are written, so the data are read once. The report is saved
    beside the layer and logged. Bronze is written as a new version folder, so a failed attempt
    never replaces a good layer. ``bronze_quality_report`` has exact distinct counts and distributions.
    """
    run_id, ts = storage.new_run_id(), storage.utc_now_iso()
    root = storage.output_root(spark)
    raw = load_raw(spark, tables_dir)
    seen = Observation("bronze")
    bronze = bronze_frame(raw, run_id, ts).observe(seen, *[c.alias(name) for name, c in ingest_metrics().items()])
    path = storage.publish_parquet(bronze, f"{root}/bronze", run_id)
    found = seen.get
    nulls = {c: found.pop(f"nulls_{c}") for c in (*RAW_COLUMNS, "styles")}
    required = {c: nulls[c] for c in REQUIRED_COLUMNS if nulls[c]}
    check = quality.schema_diff(spark, raw.schema, RAW_SCHEMA)
    lineage = {"ingestion_id": run_id, "schema_version": SCHEMA_VERSION, "source_dataset": SOURCE_DATASET, "ingestion_timestamp": ts}
    counts = lambda found: F.from_json(F.lit(json.dumps(found)), "map<string,bigint>")
    report = check.select(*[F.lit(v).alias(k) for k, v in lineage.items()], F.struct(*check.columns).alias("schema_validation"),
                          counts(required).alias("required_column_violations"), counts({c: n for c, n in nulls.items() if n}).alias("null_counts"),
                          *[F.lit(v).alias(k) for k, v in found.items()])
    storage.publish_json_rows(report, f"{root}/reports/bronze_quality", run_id)
    validation = check.first()
    if not validation["schema_valid"]:
        log.warning("raw schema differs from the declared one: %s", validation)
    if required:
        log.warning("NULLs in required columns: %s", required)
    return spark.read.parquet(path)


def bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested Bronze quality document for the raw catalogue (not written)."""
    run_id, ts = storage.new_run_id(), storage.utc_now_iso()
    raw = load_raw(spark, tables_dir)
    return quality_report(spark, bronze_frame(raw, run_id, ts), run_id, ts, raw.schema)


def silver_clean(spark: SparkSession, tables_dir: str, table_name: str = "atelier_silver") -> DataFrame:
    """Clean the catalogue into Silver, publish it, save it as a catalog table and read it back.

    Row counts after each step are taken while the rows are written, reported in the log and saved as a document.
    """
    run_id = storage.new_run_id()
    root = storage.output_root(spark)
    seen: dict[str, Observation] = {}

    def counted(stage: str, df: DataFrame) -> DataFrame:
        seen[stage] = Observation(f"silver {stage}")
        return df.observe(seen[stage], F.count(F.lit(1)).alias("rows"))

    silver = silver_stages(counted("raw", load_raw(spark, tables_dir)), counted)["silver"]
    path = storage.publish_parquet(silver, f"{root}/silver", run_id)
    storage.register_table(spark, table_name, path)
    counts = {stage: found.get["rows"] for stage, found in seen.items()}
    storage.publish_json_rows(spark.createDataFrame(list(counts.items()), "stage string, rows long").coalesce(1),
                              f"{root}/reports/silver_counts", run_id)
    log.info("silver stage counts: %s", counts)
    return spark.table(table_name)


def silver_rejects_frame(raw: DataFrame) -> DataFrame:
    """Every raw row that Silver drops, with the first rule that removed it.

    Identical rows are grouped with their multiplicity (a map-side combined
    aggregation), compared with their hash group's survivor, and expanded back
    to one row per dropped copy.
    """
    base = raw_columns(raw)
    excluded = base.where(clean.excluded_rows("subset", EXCLUDED_SUBSET)).withColumn("reason", F.lit("excluded"))
    included = base.where(~clean.excluded_rows("subset", EXCLUDED_SUBSET))
    copies = included.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    survivors = clean.dedup_by_key(included, "phash", TIE_BREAK)
    s = survivors.select(*[F.col(c).alias(f"_s_{c}") for c in RAW_COLUMNS])
    tagged = copies.join(s, F.col("phash").eqNullSafe(F.col("_s_phash")), "inner")
    same = F.lit(True)
    for c in RAW_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    tagged = tagged.withColumn("_survivor", same).select(*RAW_COLUMNS, "_n", "_survivor")
    fails_size = ~clean.within_ranges(SIZE_BOUNDS)
    dup_counts = tagged.withColumn("_dups", F.when(F.col("_survivor"), F.col("_n") - 1).otherwise(F.col("_n")))
    duplicates = replicate(dup_counts, "_dups").withColumn("reason", F.lit("duplicate"))
    too_small = (tagged.where(F.col("_survivor") & fails_size)
                 .withColumn("reason", F.lit("size")))
    cols = RAW_COLUMNS + ["reason"]
    return excluded.select(*cols).unionByName(duplicates.select(*cols)).unionByName(too_small.select(*cols))


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the rows Silver drops and publish them beside the Silver layer."""
    root = storage.output_root(spark)
    rejects = silver_rejects_frame(load_raw(spark, tables_dir))
    path = storage.publish_parquet(rejects, f"{root}/silver_rejects")
    return spark.read.parquet(path)


def gold_label_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Gold from the catalogue and publish it with CSV exports of Gold and the vocabularies.

    The capped rows are checkpointed once: the three vocabularies and the
    encoding all read them, and the checkpoint cuts the lineage back to the scan.
    """
    run_id = storage.new_run_id()
    root = storage.output_root(spark)
    silver = silver_frame(load_raw(spark, tables_dir))
    kept = capped_frame(silver).checkpoint(eager=True)
    vocab = vocabularies(kept)
    gold, _ = encode_and_split(kept, vocab)
    path = storage.publish_parquet(gold, f"{root}/gold", run_id, partition_by=["split"])
    published = spark.read.parquet(path).select(*GOLD_COLUMNS)
    storage.publish_csv(published, f"{root}/exports/gold", run_id)
    for kind, v in vocab.items():
        idx = f"{kind}_idx"
        storage.publish_csv(v.select(F.col("value").alias(kind), F.col("idx").alias(idx)),
                            f"{root}/exports/{kind}_vocabulary", run_id)
    per_split = quality.value_counts(published, "split", "split")
    storage.publish_json_rows(per_split.coalesce(1), f"{root}/reports/gold_split_counts", run_id)
    log.info("gold rows per split: %s", {r["split"]: r["rows"] for r in per_split.collect()})
    return published


def encode_and_split(kept: DataFrame, vocab: dict[str, DataFrame], seed: int = SEED):
    encoded = labels.encode_labels(kept, "style", vocab["style"], "style_idx")
    encoded = labels.encode_labels(encoded, "artist", vocab["artist"], "artist_idx")
    encoded = labels.encode_labels(encoded, "primary_genre", vocab["genre"], "genre_idx")
    return clean.conform(sampling.stratified_split(encoded, "phash", seed), GOLD_COLUMNS), vocab


def stage_counts(raw: DataFrame, silver: DataFrame | None = None, gold: DataFrame | None = None) -> DataFrame:
    """Rows remaining after each step, from two aggregation passes.

    One pass over the raw rows gives the raw, included and deduplicated counts
    (dedup leaves one row per distinct phash among included rows); one pass
    over Silver gives the Silver count and the Gold count, which is the sum of
    ``min(rows, cap)`` per style.
    """
    silver = silver if silver is not None else silver_frame(raw)
    included = ~clean.excluded_rows("subset", EXCLUDED_SUBSET)
    first = raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("raw"),
        F.count_if(included).cast("bigint").alias("excluded"),
        F.count_distinct(F.when(included, F.struct(F.col("phash").alias("v")))).cast("bigint").alias("deduplicated"))
    per_style = silver.groupBy("style").agg(F.count(F.lit(1)).alias("n"))
    second = per_style.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("silver"),
        F.coalesce(F.sum(F.least(F.col("n"), F.lit(STYLE_CAP))), F.lit(0)).cast("bigint").alias("gold"))
    if gold is not None:
        second = second.drop("gold").withColumn("_one", F.lit(1)).join(
            gold.agg(F.count(F.lit(1)).cast("bigint").alias("gold")).withColumn("_one", F.lit(1)), "_one")
    rows = first.withColumn("bronze", F.col("raw")).withColumn("_one", F.lit(1)).join(
        second.withColumn("_one", F.lit(1)), "_one")
    stages = ["raw", "bronze", "excluded", "deduplicated", "silver", "gold"]
    return rows.select(F.explode(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).alias("rows"))
                                         for n in stages])).alias("s")).select("s.stage", "s.rows")


# ---------------------------------------------------------------- queries over the raw catalogue

def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the delivered catalogue compared with the declared raw schema."""
    return quality.schema_diff(spark, load_raw(spark, tables_dir).schema, RAW_SCHEMA)


def required_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per required column, only columns that have any."""
    return quality.null_counts(load_raw(spark, tables_dir), REQUIRED_COLUMNS)


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per Bronze content column (raw columns and ``styles``) in one pass."""
    bronze = raw_columns(load_raw(spark, tables_dir)).withColumn("styles", path_label("filename"))
    return quality.null_counts(bronze, RAW_COLUMNS + ["styles"])


def phash_duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, distinct hashes (NULL as one) and surplus rows."""
    return quality.duplicate_stats(load_raw(spark, tables_dir), "phash").select(
        "record_count", "unique_phash", "duplicate_phash_count")


def dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and rounded mean of width and height."""
    return quality.numeric_profile(load_raw(spark, tables_dir), ["width", "height"]).select(
        "min_width", "max_width", "avg_width", "min_height", "max_height", "avg_height")


def style_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per style label, most frequent first."""
    raw = load_raw(spark, tables_dir)
    return (quality.value_counts(raw, path_label("filename"), "style")
            .orderBy(F.col("rows").desc(), F.col("style").asc_nulls_first()))


def subset_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per subset value, NULL included."""
    return quality.value_counts(load_raw(spark, tables_dir), "subset", "subset")


def catalogue_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts over raw values; only the artist count leaves NULL out."""
    raw = load_raw(spark, tables_dir)
    return raw.agg(
        quality.count_distinct_values("artist", False).alias("unique_artists"),
        quality.count_distinct_values(path_label("filename"), True).alias("unique_styles"),
        quality.count_distinct_values("genre", True).alias("unique_genre_strings"),
        quality.count_distinct_values("phash", True).alias("unique_phash"),
    )


def multi_genre_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose ``genre_count`` is above 1."""
    return quality.count_where(load_raw(spark, tables_dir), {"multi_genre_entries": F.col("genre_count") > 1})


def approx_catalogue_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per style, sketch estimates of distinct artists and hashes.

    Theta sketches merge map-side and are exact below 16,384 distinct values
    per style, with about 0.8% relative standard error above.
    """
    raw = load_raw(spark, tables_dir)
    return raw.groupBy(path_label("filename").alias("style")).agg(
        quality.approx_distinct("artist", False).alias("artists_est"),
        quality.approx_distinct("phash", True).alias("hashes_est"))


def primary_genre_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed primary genre of every distinct raw genre string."""
    genres = load_raw(spark, tables_dir).select("genre").distinct()
    return genres.withColumn("primary_genre", first_list_item("genre"))


def artist_whitespace_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised spelling of every distinct raw artist value."""
    artists = load_raw(spark, tables_dir).select("artist").distinct()
    return artists.withColumn("artist_clean", normalize_whitespace("artist"))


def phash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per perceptual hash, the lowest by filename then the other columns."""
    raw = raw_columns(load_raw(spark, tables_dir))
    return clean.dedup_by_key(raw, "phash", TIE_BREAK).select(*RAW_COLUMNS)


def size_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with width and height in [200, 10000]; NULL fails."""
    return clean.filter_ranges(raw_columns(load_raw(spark, tables_dir)), SIZE_BOUNDS)


def silver_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` Silver rows by filename then phash (a top-k, not a full sort)."""
    silver = silver_frame(load_raw(spark, tables_dir))
    return silver.orderBy(F.col("filename").asc_nulls_first(), F.col("phash").asc_nulls_first()).limit(n)


def layer_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after each Bronze, Silver and Gold step."""
    return stage_counts(load_raw(spark, tables_dir))


def style_cap_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with each style capped at 3000 random rows."""
    return capped_frame(silver_frame(load_raw(spark, tables_dir)))


def stratified_sample_by_style(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Each Silver row kept independently with probability ``fraction``."""
    silver = silver_frame(load_raw(spark, tables_dir))
    return sampling.stratified_sample(silver, "style", fraction, "phash", SEED, salt="sample")


def gold_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The style, genre and frequent-artist vocabularies as ``(kind, value, idx)``."""
    kept = capped_frame(silver_frame(load_raw(spark, tables_dir))).checkpoint(eager=True)
    return vocabulary_table(vocabularies(kept))


def gold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows (not written)."""
    return gold_frame(spark, tables_dir)


def artist_label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows with and without a frequent-artist label."""
    gold = gold_frame(spark, tables_dir)
    return quality.count_where(gold, {"with_artist": F.col("artist_idx") >= 0,
                                      "without_artist": F.col("artist_idx") == -1})



def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows per style and split, with each split's share of its style.

    A quick check that the per-row split draw kept every style near 80/10/10.
    """
    gold = gold_frame(spark, tables_dir)
    per = gold.groupBy("style", "split").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    totals = gold.groupBy("style").agg(F.count(F.lit(1)).cast("bigint").alias("_total"))
    joined = per.join(totals, per["style"].eqNullSafe(totals["style"]), "inner")
    return joined.select(per["style"], "split", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def duplicate_hash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perceptual hashes shared by more than one catalogue row, for curation review.

    Per hash: rows, distinct filenames and artists, the first and last filename.
    Everything is a mergeable aggregate, so a hash shared by millions of rows
    is summarised without gathering its members.
    """
    raw = load_raw(spark, tables_dir)
    groups = raw.groupBy("phash").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("filename").cast("bigint").alias("filenames"),
        F.count_distinct("artist").cast("bigint").alias("artists"),
        F.min("filename").alias("first_filename"), F.max("filename").alias("last_filename"))
    return groups.where(F.col("rows") > 1)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each constant states a query's result over the raw tables registered as views
# under their names; tests compare the Spark jobs with them.

_STYLE = "split_part(filename, '/', 1)"
_PRIMARY_GENRE = """(CASE WHEN ends_with(g1, ' ') THEN substr(g1, 1, length(g1) - 1) ELSE g1 END)"""
_TIE = ("filename NULLS FIRST, artist NULLS FIRST, genre NULLS FIRST, description NULLS FIRST, "
        "width NULLS FIRST, height NULLS FIRST, genre_count NULLS FIRST, subset NULLS FIRST")
_RAW = "filename, artist, genre, description, phash, width, height, genre_count, subset"

REQUIRED_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls FROM artworks "
    f"HAVING count(*) FILTER (WHERE {c} IS NULL) > 0" for c in REQUIRED_COLUMNS)

COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {e} IS NULL)::BIGINT AS nulls FROM artworks "
    f"HAVING count(*) FILTER (WHERE {e} IS NULL) > 0"
    for c, e in [(c, c) for c in RAW_COLUMNS] + [("styles", _STYLE)])

PHASH_DUPLICATE_STATS_SQL = """
SELECT count(*)::BIGINT AS record_count,
       (count(DISTINCT phash) + max(CASE WHEN phash IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_phash,
       (count(*) - count(DISTINCT phash) - max(CASE WHEN phash IS NULL THEN 1 ELSE 0 END))::BIGINT
           AS duplicate_phash_count
FROM artworks"""

DIMENSION_PROFILE_SQL = """
SELECT min(width) AS min_width, max(width) AS max_width, round(avg(width))::DOUBLE AS avg_width,
       min(height) AS min_height, max(height) AS max_height, round(avg(height))::DOUBLE AS avg_height
FROM artworks"""

STYLE_DISTRIBUTION_SQL = f"""
SELECT {_STYLE} AS style, count(*)::BIGINT AS rows FROM artworks GROUP BY 1 ORDER BY rows DESC, style"""

SUBSET_DISTRIBUTION_SQL = "SELECT subset, count(*)::BIGINT AS rows FROM artworks GROUP BY 1"

CATALOGUE_CARDINALITIES_SQL = f"""
SELECT count(DISTINCT artist)::BIGINT AS unique_artists,
       (count(DISTINCT {_STYLE}) + max(CASE WHEN filename IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_styles,
       (count(DISTINCT genre) + max(CASE WHEN genre IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_genre_strings,
       (count(DISTINCT phash) + max(CASE WHEN phash IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_phash
FROM artworks"""

MULTI_GENRE_COUNT_SQL = "SELECT count(*) FILTER (WHERE genre_count > 1)::BIGINT AS multi_genre_entries FROM artworks"

APPROX_CATALOGUE_CARDINALITIES_EXACT_SQL = f"""
SELECT {_STYLE} AS style, count(DISTINCT artist)::BIGINT AS artists_est,
       (count(DISTINCT phash) + max(CASE WHEN phash IS NULL THEN 1 ELSE 0 END))::BIGINT AS hashes_est
FROM artworks GROUP BY 1"""

PRIMARY_GENRE_PARSE_SQL = f"""
WITH d AS (SELECT DISTINCT genre FROM artworks),
g0 AS (SELECT genre, split_part(translate(genre, '[]''', ''), ',', 1) AS g FROM d),
g AS (SELECT genre, CASE WHEN starts_with(g, ' ') THEN substr(g, 2) ELSE g END AS g1 FROM g0)
SELECT genre, {_PRIMARY_GENRE} AS primary_genre FROM g"""

ARTIST_WHITESPACE_NORMALIZE_SQL = r"""
SELECT artist, regexp_replace(trim(artist, ' '), '[ \t\n\r\f\x0B]+', ' ', 'g') AS artist_clean
FROM (SELECT DISTINCT artist FROM artworks)"""

PHASH_DEDUP_SQL = f"""
SELECT {_RAW} FROM (
  SELECT *, row_number() OVER (PARTITION BY phash ORDER BY {_TIE}) AS rn FROM artworks) WHERE rn = 1"""

SIZE_RANGE_FILTER_SQL = f"""
SELECT {_RAW} FROM artworks WHERE width BETWEEN 200 AND 10000 AND height BETWEEN 200 AND 10000"""

SILVER_SQL = f"""
WITH inc AS (SELECT {_RAW} FROM artworks WHERE subset <> 'uncertain artist'),
ded AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phash ORDER BY {_TIE}) AS rn FROM inc)
        WHERE rn = 1),
p0 AS (SELECT *, split_part(translate(genre, '[]''', ''), ',', 1) AS g FROM ded),
p1 AS (SELECT *, CASE WHEN starts_with(g, ' ') THEN substr(g, 2) ELSE g END AS g1 FROM p0)
SELECT filename, {_STYLE} AS style,
       regexp_replace(trim(artist, ' '), '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g') AS artist,
       {_PRIMARY_GENRE} AS primary_genre, description, phash, width, height, genre_count, subset
FROM p1 WHERE width BETWEEN 200 AND 10000 AND height BETWEEN 200 AND 10000"""

SILVER_CLEAN_SQL = SILVER_SQL

SILVER_PREVIEW_SQL = f"""
SELECT * FROM ({SILVER_SQL}) ORDER BY filename NULLS FIRST, phash NULLS FIRST LIMIT 5"""

SILVER_REJECTS_SQL = f"""
WITH r AS (SELECT {_RAW}, subset IS NULL OR subset = 'uncertain artist' AS excl FROM artworks),
inc AS (SELECT *, row_number() OVER (PARTITION BY phash ORDER BY {_TIE}) AS rn FROM r WHERE NOT excl)
SELECT {_RAW}, 'excluded' AS reason FROM r WHERE excl
UNION ALL SELECT {_RAW}, 'duplicate' FROM inc WHERE rn > 1
UNION ALL SELECT {_RAW}, 'size' FROM inc WHERE rn = 1
  AND NOT coalesce(width BETWEEN 200 AND 10000 AND height BETWEEN 200 AND 10000, false)"""


def _u_sql(salt: str) -> str:
    from atelier.functions.hashing import uniform_sql
    return uniform_sql(SEED, salt, "phash")


CAPPED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY style ORDER BY {_u_sql('cap')}, phash NULLS FIRST) AS rn
  FROM ({SILVER_SQL})) WHERE rn <= {STYLE_CAP}"""

STYLE_CAP_SAMPLE_SQL = CAPPED_SQL

STRATIFIED_SAMPLE_BY_STYLE_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE {_u_sql('sample')} < 0.8"

GOLD_VOCABULARIES_SQL = f"""
WITH k AS ({CAPPED_SQL})
SELECT 'style' AS kind, style AS value,
       (row_number() OVER (ORDER BY style NULLS FIRST) - 1)::INTEGER AS idx FROM (SELECT DISTINCT style FROM k)
UNION ALL
SELECT 'genre', primary_genre, (row_number() OVER (ORDER BY primary_genre NULLS FIRST) - 1)::INTEGER
FROM (SELECT DISTINCT primary_genre FROM k)
UNION ALL
SELECT 'artist', artist, (row_number() OVER (ORDER BY artist NULLS FIRST) - 1)::INTEGER
FROM (SELECT artist FROM k GROUP BY artist HAVING count(*) >= {MIN_ARTIST_ROWS})"""

GOLD_SQL = f"""
WITH k AS ({CAPPED_SQL}), v AS ({GOLD_VOCABULARIES_SQL})
SELECT k.filename, k.style, k.artist, k.primary_genre, k.description, k.phash, k.width, k.height,
       k.genre_count, coalesce(vs.idx, -1)::INTEGER AS style_idx, coalesce(va.idx, -1)::INTEGER AS artist_idx,
       coalesce(vg.idx, -1)::INTEGER AS genre_idx,
       CASE WHEN {_u_sql('split')} < 0.8 THEN 'train' WHEN {_u_sql('split')} < 0.9 THEN 'val'
            ELSE 'test' END AS split
FROM k
LEFT JOIN v vs ON vs.kind = 'style' AND vs.value IS NOT DISTINCT FROM k.style
LEFT JOIN v va ON va.kind = 'artist' AND va.value IS NOT DISTINCT FROM k.artist
LEFT JOIN v vg ON vg.kind = 'genre' AND vg.value IS NOT DISTINCT FROM k.primary_genre"""

GOLD_LABEL_SPLIT_SQL = GOLD_SQL

ARTIST_LABEL_COVERAGE_SQL = f"""
SELECT count(*) FILTER (WHERE artist_idx >= 0)::BIGINT AS with_artist,
       count(*) FILTER (WHERE artist_idx = -1)::BIGINT AS without_artist FROM ({GOLD_SQL})"""

LAYER_STAGE_COUNTS_SQL = f"""
WITH inc AS (SELECT * FROM artworks WHERE subset <> 'uncertain artist'),
s AS ({SILVER_SQL})
SELECT 'raw' AS stage, count(*)::BIGINT AS rows FROM artworks
UNION ALL SELECT 'bronze', count(*)::BIGINT FROM artworks
UNION ALL SELECT 'excluded', count(*)::BIGINT FROM inc
UNION ALL SELECT 'deduplicated', (count(DISTINCT phash) + max(CASE WHEN phash IS NULL THEN 1 ELSE 0 END))::BIGINT
  FROM inc
UNION ALL SELECT 'silver', count(*)::BIGINT FROM s
UNION ALL SELECT 'gold', coalesce(sum(least(n, {STYLE_CAP})), 0)::BIGINT
  FROM (SELECT style, count(*) AS n FROM s GROUP BY style)"""

BRONZE_CONTENT_SQL = f"SELECT {_RAW}, {_STYLE} AS styles FROM artworks"

SPLIT_BALANCE_SQL = f"""
WITH g AS ({GOLD_SQL})
SELECT style, split, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY style) AS share
FROM g GROUP BY style, split"""

DUPLICATE_HASH_GROUPS_SQL = """
SELECT phash, count(*)::BIGINT AS rows, count(DISTINCT filename)::BIGINT AS filenames,
       count(DISTINCT artist)::BIGINT AS artists, min(filename) AS first_filename, max(filename) AS last_filename
FROM artworks GROUP BY phash HAVING count(*) > 1"""

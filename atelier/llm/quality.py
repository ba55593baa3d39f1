"""Quality rules whose thresholds follow the corpus.

Fixed cutoffs reject whole languages or sites that merely look different. Here
each (language, source) group gets its own limits, read from mergeable quantile
sketches of its documents. A group with few documents borrows the merged sketch
of its language, and a rare language that of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import saved
from atelier.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A ratio is an outlier beyond the upper quartile plus this many quartile ranges ...
FENCE = 6.0
# ... where that range counts as at least this share of the median, and as at least the value given for the ratio. So a very
# uniform group keeps its slightly different documents, also where most have no symbols or repeated lines and the range is 0.
MIN_SPREAD = 0.02
SPREADS = {"symbols_per_word": 1 / 30, "chars_per_word": 0.0, "dup_line_share": 1 / 12}
MIN_GROUP = 200


def _words(text: Column) -> Column:
    for space in "\t\n\v\f\r":  # splitting at one plain character is several times faster than at a pattern
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _ratios(n_words: Column, chars: Column, symbols: Column, lines: Column, dup_lines: Column) -> dict[str, Column]:
    """The three ratios that have thresholds; NULL for a text without words."""
    some = F.when(n_words > 0, n_words)
    return {"symbols_per_word": symbols / some, "chars_per_word": chars / some,
            "dup_line_share": dup_lines / F.when(lines > 0, lines)}


def _measured(docs: DataFrame, text: str, repeats: bool) -> DataFrame:
    """``doc`` (all columns), the counts of each text, and its ratios. NULL text has no words."""
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    df = df.select("doc", "text", _words(F.col("text")).alias("words"),
                   F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"))
    counts = [F.size("words").cast("long").alias("n_words"),
              F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
              F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
              F.size("lines").cast("long").alias("n_lines"),
              (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")]
    if repeats:
        # Windows of three words as (hash, first word), sorted so that equal ones are neighbours.
        last = F.size("words") - 2
        windows = F.when(last > 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(1)) - 1), lambda i: F.struct(
            F.xxhash64(F.col("words")[i], F.col("words")[i + 1], F.col("words")[i + 2]).alias("h"), i.alias("i"))))
        df = df.select("doc", *counts, F.sort_array(windows).alias("w"))
        same = lambda x, k: F.coalesce(F.get(F.col("w"), k)["h"] == x["h"], F.lit(False))
        df = df.withColumn("w", F.transform(F.filter("w", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
        covered = F.array_distinct(F.concat("w", F.transform("w", lambda i: i + 1), F.transform("w", lambda i: i + 2)))
        df = df.withColumn("n_repeat_words", F.greatest(F.size(covered), F.lit(0)).cast("long")).drop("w")
    else:
        df = df.select("doc", *counts)
    return df.withColumns(_ratios(*[F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")]))


def learn_thresholds(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Upper limits of each ratio per group: ``lang, source`` and one column ``max_<ratio>`` each.

    Every document counts. Sketches are built per group and merged upwards, so
    the texts are read once and only sketches meet.
    """
    measured = _measured(docs, text, repeats=False)
    lang, source = (F.col("doc")[g].cast("string") for g in groups)
    names = list(SPREADS)
    fine = saved(measured.groupBy(lang.alias("lang"), source.alias("source")).agg(
        F.count("symbols_per_word").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in names]), "sketches")
    filled = fine.where("n > 0")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in names]]
    by_lang = filled.groupBy("lang").agg(*merged)
    overall = filled.agg(*merged)

    def limits(df: DataFrame, level: str) -> DataFrame:
        out = [F.col("n").alias(f"n_{level}")]
        for r in names:
            low, middle, high = (F.kll_sketch_get_quantile_double(F.col(r), F.lit(p)) for p in (0.25, 0.5, 0.75))
            spread = F.greatest(high - low, MIN_SPREAD * middle, F.lit(SPREADS[r]))
            out.append(F.when(F.col("n") > 0, high + FENCE * spread).alias(f"{level}_{r}"))
        return df.select(*[c for c in ("lang", "source") if c in df.columns], *out)

    own, wide, all_ = limits(fine, "own"), limits(by_lang, "lang"), limits(overall, "all")
    joined = (own.alias("a").join(wide.alias("b"), F.col("a.lang").eqNullSafe(F.col("b.lang")), "left")
              .join(all_, F.lit(True), "left"))  # one row
    pick = lambda r: (F.when(F.col("n_own") >= MIN_GROUP, F.col(f"own_{r}"))
                      .when(F.col("n_lang") >= MIN_GROUP, F.col(f"lang_{r}")).otherwise(F.col(f"all_{r}")))
    return saved(joined.select("a.lang", "a.source", *[pick(r).alias(f"max_{r}") for r in names]), "thresholds")


def judge(docs: DataFrame, thresholds: DataFrame, text: str = "text",
          groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Each document's counts and verdict: ``doc``, counts, ``base_failed`` and ``kept``.

    A document is kept if it has at least 50 words, repeated windows of three
    words cover at most half of them, and no ratio is above its group's limit.
    Empty and NULL texts have no words and fail. A group without thresholds has
    only the base rules.
    """
    measured = _measured(docs, text, repeats=True)
    limits = thresholds.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                               *[f"max_{r}" for r in SPREADS])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    outlier = F.lit(False)
    for r in SPREADS:
        outlier = outlier | F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False))
    joined = measured.join(limits, F.col("doc")[groups[0]].cast("string").eqNullSafe(F.col("_lang"))
                           & F.col("doc")[groups[1]].cast("string").eqNullSafe(F.col("_source")), "left")
    return joined.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~outlier).alias("kept"), *SPREADS)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    judged = judge(docs, learn_thresholds(docs))
    return judged.select("doc.doc_id", *judged.columns[1:])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    judged = judge(docs, learn_thresholds(docs)).select("doc", "kept", F.monotonically_increasing_id().alias("row"))
    # The row number keeps the filter above the counts; below them, Spark would count again for every condition.
    return judged.where("kept AND row >= 0").select("doc.*")

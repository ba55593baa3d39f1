"""Dense positions and running sums over a global order, without a single-task window.

A window ordered over a whole table (or over one huge group) runs in a single
task. These helpers range-partition by ``(group, order)`` instead, compute
positions or sums inside each range partition, and add the totals of the
earlier partitions of the same group. The totals table has at most
``partitions + groups`` rows, so it is broadcast; the helpers are meant for a
few large groups (splits, epochs, runs), not for many tiny ones, where a plain
window per group is the right tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _sort_keys(cols: list) -> list:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def _with_offsets(rows: DataFrame, offsets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Attach each row's partition offset; NULL is a group like any other."""
    keys = ["_pid", *group_cols]
    renamed = offsets.withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(keys)})
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return rows.join(F.broadcast(renamed), same, "inner").drop(*[f"_k{i}" for i in range(len(keys))])


def dense_position(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group, by ``order_cols``.

    ``order_cols`` must be unique within a group so positions are repeatable.
    Rows are range-partitioned and sorted; inside a partition a row's position is
    its monotonically increasing id minus the smallest id of its group there,
    and the counts of earlier partitions are added from a broadcast table.
    The numbered rows are checkpointed (eagerly) so the counts and the rows
    are read from the same materialised ids instead of recomputing the input.
    """
    n = _partitions(df, num_partitions)
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (df.repartitionByRange(n, *_sort_keys(keys))
              .sortWithinPartitions(*_sort_keys(keys))
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = _with_offsets(ranged, offsets, group_cols)
    return (joined.withColumn(name, (F.col("_mid") - F.col("_first") + F.col("_offset")).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))


def prefix_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str],
                num_partitions: int | None = None, prefix: str = "before_") -> DataFrame:
    """Add, per value column, the sum over rows earlier in the group (exclusive running sum).

    ``order_cols`` must be unique within a group (aggregate ties first).
    """
    n = _partitions(df, num_partitions)
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n, *_sort_keys(keys)).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy("_pid", *group_cols).orderBy(*_sort_keys(order_cols))
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumns({f"_l_{v}": F.coalesce(F.sum(v).over(local_w), F.lit(0)) for v in value_cols})
    totals = ranged.groupBy("_pid", *group_cols).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols, *[
        F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    joined = _with_offsets(local, offsets, group_cols)
    return (joined.withColumns({f"{prefix}{v}": F.col(f"_l_{v}") + F.col(f"_o_{v}") for v in value_cols})
            .drop("_pid", *[f"_l_{v}" for v in value_cols], *[f"_o_{v}" for v in value_cols]))


def replicate(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count of 0 or less vanish).

    Copies are generated in chunks of at most ``chunk`` so that a row repeated
    billions of times never materialises one huge array.
    """
    n = F.col(count_col).cast("bigint")
    positive = df.where(n > 0)
    chunks = positive.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                                F.ceil(n / F.lit(chunk)).cast("bigint") - 1)))
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * F.lit(chunk))
    return (chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
            .drop("_chunk", "_copy"))

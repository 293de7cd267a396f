"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millsense.session import ensure_rdd_checkpoint_dir

PYTHON_TASKS_CONF = "millsense.python.tasks"
ROWS_PER_TASK = 500_000


def inline_rows(wide: DataFrame, rows: Sequence[dict[str, Column]]) -> DataFrame:
    """Turn a one-row aggregate into one output row per dict.

    Every dict maps output column names to expressions over ``wide``; the
    expressions of one name must share a type (cast them).
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows]
    return wide.select(F.inline(F.array(*structs)))


def to_long(
    df: DataFrame,
    section: str,
    key_cols: Sequence[str],
    metric_cols: Sequence[str],
) -> DataFrame:
    """Long report form ``(section, item, metric, value)``.

    ``item`` is the row's key as text, several keys joined by '|', or 'all'
    for a one-row result; ``value`` is the metric as double, NULL kept.
    """
    if key_cols:
        item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in key_cols])
    else:
        item = F.lit("all")
    structs = [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_cols
    ]
    return df.select(
        F.lit(section).alias("section"),
        item.alias("item"),
        F.inline(F.array(*structs)),
    )


def counted_once(small: DataFrame) -> DataFrame:
    """A small aggregate, computed now and checkpointed, so that reports built on it do not read its input again."""
    ensure_rdd_checkpoint_dir(small.sparkSession)
    return small.checkpoint()


def in_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows sorted into ranges of about equal size by ``columns``, with the number of their range as ``_range``.

    Spark takes the limits from a sample of the rows, so ranges stay even
    however the values are spread. The result is checkpointed: all that
    builds on it sees the same ranges. A range serves as the bucket of
    :func:`running_totals`.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*columns).withColumn("_range", F.spark_partition_id()).checkpoint()


def running_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str | Sequence[str],
    sum_cols: Sequence[str],
    bucket: Column,
    descending: bool = True,
) -> DataFrame:
    """Running sums of ``sum_cols`` within ``partition_cols``, ordered by unique ``order_col`` values.

    A window partitioned only by a few keys would put each key's rows in one
    task. Instead rows are split into ``bucket`` ranges that are monotone in
    the order column: a window inside each (partition, bucket) gives the local
    running sum, and a small window over the per-bucket totals gives each
    bucket's offset. The totals table has one row per partition key and
    bucket, so its size is set by the bucket count, not by the data.
    Output: the input columns plus ``cum_<name>`` per summed column.
    """
    keyed = df.withColumn("_bucket", bucket)
    part = [*partition_cols, "_bucket"]
    totals = keyed.groupBy(*part).agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    earlier = Window.partitionBy(*partition_cols).orderBy(border).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *part,
        *[F.coalesce(F.sum(f"_bt_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    oorder = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    inside = Window.partitionBy(*part).orderBy(*oorder).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.select("*", *[F.sum(c).over(inside).alias(f"_loc_{c}") for c in sum_cols])
    joined = local.join(offsets, on=part, how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )


def exact_quantile(
    df: DataFrame,
    col: str,
    q: float,
    n: int | None = None,
    lo: float | None = None,
    hi: float | None = None,
    buckets: int = 4096,
    max_collect: int = 100_000,
) -> float | None:
    """Linearly interpolated quantile at position q x (n - 1) of the sorted non-null values.

    Exact without holding every value in one place: each pass counts values
    in equal-width buckets of the current range (one small aggregation) and
    keeps the bucket holding the lower of the two ranks, until it has at most
    ``max_collect`` values or a single repeated value. The upper rank is then
    the same value or the next larger one. Pass ``n``, ``lo`` and ``hi``
    (count, minimum, maximum) when they are already known.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    if n is None or lo is None or hi is None:
        stats = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
        n, lo, hi = int(stats[0]), stats[1], stats[2]
    if n == 0:
        return None
    rank = int(q * (n - 1) // 1)
    frac = q * (n - 1) - rank
    lower = _order_statistic(values, rank, float(lo), float(hi), buckets, max_collect)
    if frac == 0:
        return lower
    row = values.agg(
        F.count_if(F.col("v") <= lower).alias("reached"), F.min(F.when(F.col("v") > lower, F.col("v"))).alias("next")
    ).first()
    upper = lower if row["reached"] > rank + 1 else row["next"]
    return lower + (upper - lower) * frac


def _order_statistic(values: DataFrame, rank: int, lo: float, hi: float, buckets: int, max_collect: int) -> float:
    """The value ``v`` at a 0-based rank, given the smallest and largest value."""
    below = 0  # values under the current range
    while lo != hi:
        in_range = values.where((F.col("v") >= lo) & (F.col("v") <= hi))
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit((hi - lo) / buckets)).cast("int"), F.lit(buckets - 1))
        counts = (
            in_range.groupBy(b.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
            .orderBy("b")
            .collect()
        )
        for row in counts:
            if below + row["c"] > rank:
                break
            below += row["c"]
        narrowed = (float(row["mn"]), float(row["mx"]))
        if row["c"] <= max_collect and narrowed[0] != narrowed[1]:
            held = in_range.where((F.col("v") >= narrowed[0]) & (F.col("v") <= narrowed[1])).orderBy("v").collect()
            return float(held[rank - below]["v"])
        lo, hi = narrowed
    return lo


def spread_for_python(df: DataFrame) -> DataFrame:
    """The rows dealt out evenly to as many tasks as ``millsense.python.tasks`` names; unset, they stay as read.

    Meant for a small table in one Parquet row group, over which a forest walk
    or kernel sum would otherwise run in a single task.
    """
    tasks = df.sparkSession.conf.get(PYTHON_TASKS_CONF, None)
    return df.repartition(int(tasks)) if tasks else df


def in_even_tasks(df: DataFrame, rows: int, *by: str | Column, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """About ``rows`` rows dealt out by the values of ``by`` to tasks of about ``rows_per_task``.

    Meant for steps that hold their rows in memory: a scan cuts files by their
    size on disk, where readings take so little that one task would get millions.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))
    return df.repartition(tasks, *by)

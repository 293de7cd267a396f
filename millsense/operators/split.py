"""Eligible readings, exact seeded stratified split, stratified folds and class weights.

Eligible readings are the rows a model may learn from: a udi, a 0/1 label,
an exact product type L/M/H and five present sensors. Exact repeats count
once, and a udi delivered with different values keeps only its strictly
latest reading (or none when the latest time is shared or unknown).

The split takes exact class quotas: of n readings, ceil(share x n) go to
test; the training size is shared between labels by the floor of each
label's share, a leftover going to the larger remainder (label 0 on a tie).
Which readings go where is a seeded hash order, so the result does not
depend on partitioning or row order.

Ranks inside a label come from :func:`running_totals`: the hash's high bits
cut each label into buckets, each bucket is ranked on its own, and bucket
offsets come from a table of per-bucket counts. No task ever holds a whole
label.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millsense.functions.numeric import present
from millsense.operators.common import ROWS_PER_TASK, in_even_tasks, running_totals
from millsense.schema import KEY, LABEL, READ_AT, SENSORS, TYPE, TYPE_LEVELS

ROWS_PER_BUCKET = 1_000_000


def _crowded_keys(rows: DataFrame, key: str, copies: int) -> list:
    """The keys of which there may be more than ``copies`` rows, at most 100, from a sketch made in one pass."""
    found = rows.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k({key}, 100, 10000)")).first()[0]
    return [item for item, count in found or [] if count > copies]


def eligible_readings(
    curated: DataFrame, key: str = KEY, label: str = LABEL, time_col: str = READ_AT, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Readings fit for modelling, one row per udi.

    One shuffle by udi brings together all that decides on a reading, in tasks
    small enough to work in memory: there exact repeats are removed and each
    udi keeps its strictly latest reading. Only udis with more rows than
    a task should hold have their copies removed before that shuffle.
    """
    cond = F.col(key).isNotNull() & F.col(label).isin(0, 1) & F.col(TYPE).isin(*TYPE_LEVELS)
    for s in SENSORS:
        cond = cond & present(s)
    rows = curated.where(cond)
    columns = rows.columns
    if crowded := _crowded_keys(curated, key, rows_per_task):
        many = F.col(key).isin(crowded)
        rows = rows.where(~many).union(rows.where(many).dropDuplicates(columns))
    unique_rows = in_even_tasks(rows, curated.count(), key, rows_per_task=rows_per_task).dropDuplicates(columns)
    latest_first = Window.partitionBy(key).orderBy(F.col(time_col).desc_nulls_last())
    ranked = unique_rows.select(
        *columns,
        F.row_number().over(latest_first).alias("_rn"),
        F.lead(F.lit(True), 1, False).over(latest_first).alias("_more"),
        F.lead(time_col, 1).over(latest_first).alias("_next"),
    )
    strictly_latest = ~F.col("_more") | (
        F.col(time_col).isNotNull() & (F.col("_next").isNull() | (F.col("_next") < F.col(time_col)))
    )
    return ranked.where((F.col("_rn") == 1) & strictly_latest).select(*columns)


def _bucket_bits(n: int, rows_per_bucket: int) -> int:
    """Hash bits for the rank buckets: at least 16 buckets, about ``rows_per_bucket`` rows each, at most 2^20."""
    if n <= rows_per_bucket * 16:
        return 4
    return min(20, math.ceil(math.log2(n / rows_per_bucket)))


def seeded_ranks(
    df: DataFrame,
    group_col: str,
    key: str,
    seed: int | str,
    n_rows: int,
    salt: str = "",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """0-based position of each row within its group in a seeded hash order.

    The order is (xxhash64(seed, salt, key), key): the same for a seed on any
    partitioning. Adds column ``rank``.
    """
    bits = _bucket_bits(n_rows, rows_per_bucket)
    h = F.xxhash64(F.lit(str(seed)), F.lit(salt), F.col(key))
    keyed = df.withColumn("_h", h).withColumn("_one", F.lit(1).cast("bigint"))
    bucket = F.shiftright(F.col("_h"), 64 - bits)
    ranked = running_totals(keyed, [group_col], ["_h", key], ["_one"], bucket, descending=False)
    return ranked.withColumn("rank", F.col("cum__one") - 1).drop("_h", "_one", "cum__one")


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per label value (a handful of values) on the driver."""
    rows = df.groupBy(label).count().collect()
    return {int(r[label]): int(r["count"]) for r in rows}


def train_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Training rows per label: floor of each label's share, leftovers to the largest remainders."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    n_test = math.ceil(test_share * n)
    n_train = n - n_test
    labels = sorted(counts)
    quota = {c: (n_train * counts[c]) // n for c in labels}
    remainder = {c: (n_train * counts[c]) % n for c in labels}
    leftover = n_train - sum(quota.values())
    for c in sorted(labels, key=lambda c: (-remainder[c], c))[:leftover]:
        quota[c] += 1
    return quota


def stratified_split(
    eligible: DataFrame,
    test_share: float = 0.2,
    seed: int = 42,
    key: str = KEY,
    label: str = LABEL,
    counts: dict[int, int] | None = None,
) -> DataFrame:
    """Every eligible row with ``split`` = 'train' or 'test' under exact class quotas."""
    counts = counts if counts is not None else class_counts(eligible, label)
    quota = train_quotas(counts, test_share)
    ranked = seeded_ranks(eligible, label, key, seed, sum(counts.values()), salt="split")
    limit = F.lit(None).cast("bigint")
    for c, q in quota.items():
        limit = F.when(F.col(label) == c, F.lit(q)).otherwise(limit)
    return ranked.withColumn("split", F.when(F.col("rank") < limit, "train").otherwise("test")).drop("rank")


def stratified_folds(
    train: DataFrame,
    k: int = 5,
    seed: int = 42,
    key: str = KEY,
    label: str = LABEL,
    counts: dict[int, int] | None = None,
) -> DataFrame:
    """Training rows with ``fold`` in 0..k-1 keeping the class ratio in every fold.

    Labels are laid end to end in label order and each row's fold is its
    position modulo k, so fold sizes per label are fixed by the counts.
    """
    counts = counts if counts is not None else class_counts(train, label)
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running
        running += counts[c]
    ranked = seeded_ranks(train, label, key, seed, running, salt="fold")
    offset = F.lit(0).cast("bigint")
    for c, o in offsets.items():
        offset = F.when(F.col(label) == c, F.lit(o)).otherwise(offset)
    return ranked.withColumn("fold", F.pmod(F.col("rank") + offset, F.lit(k)).cast("int")).drop("rank")


def split_summary(spark: SparkSession, counts: dict[int, int], test_share: float = 0.2) -> DataFrame:
    """Per side: readings, normals, failures, failure percentage and imbalance ratio.

    The sides have exact quotas, so the class counts tell all of it and no
    reading has to be assigned.
    """
    train = train_quotas(counts, test_share)
    sides = {"train": train, "test": {c: n - train[c] for c, n in counts.items()}}
    rows = [(side, own.get(0, 0), own.get(1, 0)) for side, own in sides.items() if sum(own.values())]
    agg = spark.createDataFrame(rows, "split string, normals bigint, failures bigint")
    agg = agg.withColumn("readings", F.col("normals") + F.col("failures"))
    return agg.select(
        "split",
        "readings",
        "normals",
        "failures",
        F.round(F.try_divide(F.col("failures") * 100.0, F.col("readings").cast("double")), 2).alias("failure_pct"),
        F.round(F.try_divide(F.col("normals").cast("double"), F.col("failures").cast("double")), 2).alias(
            "imbalance_ratio"
        ),
    )


def class_weight_table(counts: dict[int, int]) -> list[tuple[int, int, float, float | None]]:
    """(label, count, balanced weight n / (2 x count), positive weight n0 / n1) per present label."""
    n = sum(counts.values())
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    pos_weight = n0 / n1 if n1 else None
    return [(c, counts[c], n / (2.0 * counts[c]), pos_weight) for c in sorted(counts) if counts[c] > 0]

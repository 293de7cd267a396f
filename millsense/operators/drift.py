"""How far two sets of readings differ, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millsense.operators.common import in_ranges, running_totals


def feature_drift(reference: DataFrame, current: DataFrame, features: dict[str, Column]) -> DataFrame:
    """``feature, reference_n, current_n, reference_mean, current_mean, drift`` per feature.

    ``drift`` is the two-sample Kolmogorov-Smirnov statistic over all values: the
    largest difference between the shares of both sides that lie at or below
    a value. Missing values are left out. A side without values gives NULL.

    Both sides are counted per distinct value before anything is sorted, and the
    running counts go through ranges of equally many values.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), c.cast("double").alias("value")) for name, c in features.items()])

    def counted(side: DataFrame, is_current: int) -> DataFrame:
        values = side.select(F.inline(pairs)).where("value IS NOT NULL AND NOT isnan(value)")
        return values.select("feature", "value", F.lit(1 - is_current).alias("r"), F.lit(is_current).alias("c"))

    sides = counted(reference, 0).union(counted(current, 1)).groupBy("feature", "value").agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    distinct = in_ranges(sides, ["feature", "value"])
    totals = distinct.groupBy("feature").agg(
        F.sum("r").alias("reference_n"),
        F.sum("c").alias("current_n"),
        F.try_divide(F.sum(F.col("value") * F.col("r")), F.sum("r")).alias("reference_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("c")), F.sum("c")).alias("current_mean"),
    )
    # One row per feature.
    shares = running_totals(distinct, ["feature"], "value", ["r", "c"], F.col("_range"), descending=False).join(F.broadcast(totals), "feature")
    gap = F.abs(F.try_divide("cum_r", "reference_n") - F.try_divide("cum_c", "current_n"))
    drift = shares.groupBy("feature").agg(F.max(gap).alias("drift"))
    names = reference.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return names.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("reference_n", "current_n")],
        "reference_mean",
        "current_mean",
        "drift",
    )

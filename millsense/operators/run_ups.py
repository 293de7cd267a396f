"""What a machine's readings showed between one failure and the next.

A machine can send a tenth of all readings, so its history is never sorted in one
task. Readings are first summed up within short spans of time: up to each
failure of the span, and from its last failure to its end. What is left then
has a row per span, and only these rows are strung together per machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 3600


def run_ups(readings: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per time at which a machine failed, from ``readings(machine_id, read_at, failed, is_anomaly)``.

    Returns ``machine_id, failed_at, previous_failure_at, readings, outliers,
    first_warning_at`` over the readings strictly between the two failures, or
    all before the first. ``span_seconds`` changes no result. Rows without a
    time are ignored.
    """
    at = F.unix_micros("read_at")
    rows = readings.where("read_at IS NOT NULL").select(
        "machine_id", at.alias("at"), F.floor(at / (span_seconds * 1_000_000)).alias("span"), "failed", "is_anomaly"
    )
    here = ["machine_id", "span"]
    ahead = Window.partitionBy(*here).orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("end", F.min(F.when(F.col("failed"), F.col("at"))).over(ahead))
    inside = F.col("end").isNull() | (F.col("at") < F.col("end"))
    warning = inside & F.col("is_anomaly")
    sections = rows.groupBy(*here, "end").agg(
        F.count_if(inside).alias("readings"), F.count_if(warning).alias("outliers"), F.min(F.when(warning, F.col("at"))).alias("first")
    )

    # The rest of a span after its last failure belongs to the first failure of a later span.
    rest = lambda name: F.max(F.when(F.col("end").isNull(), F.col(name))).alias(name)
    spans = sections.groupBy(*here).agg(F.min("end").alias("head"), F.max("end").alias("previous"), *map(rest, ("readings", "outliers", "first")))
    failing_spans = F.count("head").over(Window.partitionBy("machine_id").orderBy("span"))
    spans = spans.withColumn("after", failing_spans)
    counts = ["readings", "outliers", "first"]
    left = spans.select("machine_id", F.col("after").alias("run"), "previous", F.lit(None).cast("bigint").alias("end"), *counts)
    heads = spans.where("head IS NOT NULL").select(
        "machine_id", F.col("after") - 1, F.lit(None).cast("bigint"), "head", *[F.lit(None).cast("bigint") for _ in counts]
    )
    totals = [F.sum("readings").alias("readings"), F.sum("outliers").alias("outliers"), F.min("first").alias("first")]
    carried = left.union(heads).groupBy("machine_id", "run").agg(F.max("previous").alias("previous"), F.max("end").alias("end"), *totals)

    earlier = F.lag("end").over(Window.partitionBy(*here).orderBy("end"))
    own = sections.where("end IS NOT NULL").select("machine_id", "end", earlier.alias("previous"), *counts)
    whole = own.unionByName(carried.where("end IS NOT NULL").drop("run")).groupBy("machine_id", "end").agg(F.max("previous").alias("previous"), *totals)
    return whole.select(
        "machine_id",
        F.timestamp_micros("end").alias("failed_at"),
        F.timestamp_micros("previous").alias("previous_failure_at"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("outliers", F.lit(0)).alias("outliers"),
        F.timestamp_micros("first").alias("first_warning_at"),
    )

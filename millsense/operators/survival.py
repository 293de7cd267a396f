"""How long machines run from one failure to the next, with runs that have not ended yet.

Failures are strung together within short spans of time first, then span by
span, so the history of the busiest machine is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millsense.operators.run_ups import SPAN_SECONDS


def runs_between_failures(readings: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """``(hours, failed)`` for every run, from ``readings(machine_id, read_at, failed)``.

    A run starts at each time at which a machine failed and ends at its next
    one. The last run has not ended (``failed`` is false) and lasts up to the
    machine's latest reading. ``hours`` are whole hours, rounded down. Rows
    without a machine or a time are ignored; ``span_seconds`` changes no result.
    """
    at = F.unix_micros("read_at")
    rows = readings.where("machine_id IS NOT NULL AND read_at IS NOT NULL").select(
        "machine_id", at.alias("at"), F.floor(at / (span_seconds * 1_000_000)).alias("span"), "failed"
    )
    latest = rows.groupBy("machine_id").agg(F.max("at").alias("latest"))
    failures = rows.where("failed").select("machine_id", "span", "at").distinct()
    following = F.lead("at").over(Window.partitionBy("machine_id", "span").orderBy("at"))
    inside = failures.select("at", following.alias("end"), F.lit(True).alias("failed")).where("end IS NOT NULL")
    spans = failures.groupBy("machine_id", "span").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    spans = spans.withColumn("next", F.lead("first").over(Window.partitionBy("machine_id").orderBy("span")))
    across = spans.join(latest, "machine_id").select(
        "at", F.coalesce("next", "latest").alias("end"), F.col("next").isNotNull().alias("failed")
    )
    return inside.union(across).select(F.expr("(end - at) div 3600000000").alias("hours"), "failed")


def survival_curve(runs: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate over ``runs(hours, failed)``: one row per length at which a run ended in failure.

    The windows see one row per distinct number of hours, however many runs there are.
    """
    lengths = runs.groupBy("hours").agg(F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failures"))
    at_risk = F.sum("runs").over(Window.orderBy(F.desc("hours")))
    ended = lengths.withColumn("at_risk", at_risk).where("failures > 0")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(Window.orderBy("hours"))
    return ended.select("hours", "at_risk", "failures", survival.alias("survival"))

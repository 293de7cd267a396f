"""What became of scored requests: settled outcomes, and the newest share of them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millsense.operators.common import in_ranges, running_totals


def settled_outcomes(reports: DataFrame) -> DataFrame:
    """``request_id, label``: the outcome in each request's latest reports that give one.

    A request without such a report, or whose latest ones contradict each other,
    has no row. Copies and the order of delivery change nothing.
    """
    # Of equal times, the larger struct has the larger outcome: both ends show whether they agree.
    failed = F.max(F.struct("observed_at", F.col("failed").alias("value")))
    sound = F.max(F.struct("observed_at", (-F.col("failed")).alias("value")))
    latest = reports.where(F.col("failed").isin(0, 1)).groupBy("request_id").agg(failed.alias("failed"), sound.alias("sound"))
    return latest.where("failed.value = -sound.value").select("request_id", F.col("failed.value").cast("int").alias("label"))


def mark_newest(requests: DataFrame, share: float, time: str = "submitted_at", key: str = "request_id") -> DataFrame:
    """The rows with ``newest``, true for exactly ``ceil(share * n)`` of them: the latest, larger keys counting as later."""
    ranged = in_ranges(requests.withColumn("_one", F.lit(1).cast("bigint")), [time, key])
    wanted = math.ceil(share * ranged.count())
    ranked = running_totals(ranged, [], [time, key], ["_one"], F.col("_range"), descending=True)
    return ranked.select(*requests.columns, (F.col("cum__one") <= wanted).alias("newest"))

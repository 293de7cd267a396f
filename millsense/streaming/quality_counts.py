"""Running per-machine quality counts over a telemetry stream.

A stateful streaming aggregation keeps, per machine, readings, failures,
rows with a missing sensor, rows with a bound violation and temperature
inversions. Partial counts are combined before the shuffle, so a machine
sending a tenth of all rows costs no more than any other.

Each micro-batch writes the complete current table (one row per machine)
to an attempt folder below ``<out>/batch_id=<n>``. A batch replayed after a
restart is skipped if an attempt was completed and written again otherwise, so
no row is counted twice and none is lost; the newest batch is the current state.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millsense.functions.numeric import is_missing
from millsense.operators.quality import is_inversion, violates_bounds
from millsense.plans.registry import finished_attempt
from millsense.schema import LABEL, MACHINE_ID, SENSORS

TELEMETRY_SCHEMA = (
    "udi bigint, product_id string, type string, air_temp_k double, process_temp_k double, speed_rpm bigint, "
    "torque_nm double, tool_wear_min bigint, machine_failure int, twf int, hdf int, pwf int, osf int, rnf int, "
    "machine_id string, read_at timestamp"
)


def quality_counts(readings: DataFrame) -> DataFrame:
    """Per machine: readings, failures, missing sensors, bound violations, inversions."""
    clean = readings.select(
        MACHINE_ID,
        LABEL,
        *[F.nanvl(F.col(s).cast("double"), F.lit(None).cast("double")).alias(s) for s in SENSORS],
    )
    any_missing = F.lit(False)
    any_violation = F.lit(False)
    for s in SENSORS:
        any_missing = any_missing | is_missing(s)
        any_violation = any_violation | F.coalesce(violates_bounds(s), F.lit(False))
    return clean.groupBy(MACHINE_ID).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col(LABEL) == 1).alias("failures"),
        F.count_if(any_missing).alias("missing"),
        F.count_if(any_violation).alias("bound_violations"),
        F.count_if(is_inversion()).alias("inversions"),
    )


def start_quality_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running per-machine quality counts over a telemetry file stream."""
    reader = spark.readStream.schema(TELEMETRY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    counts = quality_counts(reader.parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = posixpath.join(out_dir, f"batch_id={batch_id}")
        if finished_attempt(spark, target):
            return
        batch.select(
            MACHINE_ID, *[F.col(c).cast("bigint") for c in ("readings", "failures", "missing", "bound_violations", "inversions")]
        ).write.mode("errorifexists").parquet(posixpath.join(target, f"attempt-{uuid.uuid4().hex[:12]}"))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete table written by the stream."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    batches = [s.getPath() for s in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    for batch in sorted(batches, key=lambda p: -int(p.getName().rpartition("=")[2])):
        done = finished_attempt(spark, batch.toString())
        if done:
            return spark.read.parquet(done)
    raise FileNotFoundError(f"no completed batch in {out_dir}")

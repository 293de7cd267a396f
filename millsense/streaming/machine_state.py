"""Streaming machine-state scoring.

Requests are read as a file stream in arrival order. A redelivered
request_id is dropped by streaming de-duplication, whose state lives in the
checkpoint, so a copy arriving hours later or after a restart never yields
a second row. Valid requests are scored exactly as the batch job scores
them (the same column expressions and the same broadcast models) and
appended to a Parquet table by the file sink, whose commit log makes each
micro-batch land once. Invalid requests go to a quarantine table the same
way, once per request_id.

Scores depend only on the row, so lateness and order never change them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millsense.operators import forest as forest_ops
from millsense.operators import requests as req
from millsense.operators.scoring import machine_state
from millsense.sources.models import load_failure_classifier, load_outlier_forest

REQUEST_SCHEMA = (
    "request_id bigint, machine_id string, submitted_at timestamp, type string, air_temp_k string, "
    "process_temp_k string, speed_rpm string, torque_nm string, tool_wear_min string"
)


def read_request_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Scoring requests as a file stream with the request schema, optionally throttled per trigger."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def start_machine_state_stream(
    spark: SparkSession,
    source_dir: str,
    models_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the scoring and quarantine streams; returns both queries.

    Models are loaded once here (failing if either is missing) and the forest
    is broadcast once for the life of the stream.
    """
    coefs = load_failure_classifier(spark, models_dir)
    model = load_outlier_forest(spark, models_dir)
    bc = forest_ops.broadcast_model(spark, model)

    def deduplicated() -> DataFrame:
        return read_request_stream(spark, source_dir, file_glob, max_files).dropDuplicates(["request_id"])

    validated = req.validate(deduplicated())
    scored = machine_state(validated.where(F.col("is_valid")).drop("is_valid", "errors"), coefs, model, bc)
    quarantine = req.validate(deduplicated()).where(~F.col("is_valid")).select("request_id", "type", "errors")

    def start(df: DataFrame, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("path", posixpath.join(out_dir, name))
            .option("checkpointLocation", posixpath.join(checkpoint_dir, name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return start(scored, "machine_state"), start(quarantine, "quarantine")


def run_until_caught_up(queries: tuple[StreamingQuery, ...]) -> None:
    """Wait for streams to finish their available input and surface any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

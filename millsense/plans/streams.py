"""Streaming jobs run to completion over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millsense.sources.reports import new_run_dir, report_path
from millsense.sources.tables import table_path
from millsense.streaming.machine_state import run_until_caught_up, start_machine_state_stream
from millsense.streaming.quality_counts import latest_counts, start_quality_stream


def _stream_source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file filter of a table that is one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, table))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (path.toString(), None) if status.isDirectory() else (tables_dir, path.getName())


def streaming_machine_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table as a stream until caught up; returns the appended scored table."""
    run = new_run_dir(spark, "streaming_machine_state")
    out, chk = report_path(run, "tables"), report_path(run, "checkpoints")
    source, only = _stream_source(spark, tables_dir, "scoring_requests")
    queries = start_machine_state_stream(spark, source, tables_dir, out, chk, file_glob=only)
    run_until_caught_up(queries)
    return spark.read.parquet(report_path(out, "machine_state"))


def streaming_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine running quality counts over the telemetry table read as a stream."""
    run = new_run_dir(spark, "streaming_quality_counts")
    out, chk = report_path(run, "counts"), report_path(run, "checkpoint")
    source, only = _stream_source(spark, tables_dir, "telemetry")
    query = start_quality_stream(spark, source, out, chk, file_glob=only)
    run_until_caught_up((query,))
    return latest_counts(spark, out)

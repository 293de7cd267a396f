"""Report and table sinks.

Every job run writes into its own new folder below the shared checkpoint
folder (``<checkpoint>/millsense/<job>/run-<time>-<id>``), so a run never
overwrites or deletes an earlier one. Jobs return the table read back from
what they wrote, which both proves the write and avoids computing twice.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from millsense.session import shared_dir


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique run folder for a job below the shared checkpoint folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return shared_dir(spark, "millsense", job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table to a path that must not exist yet."""
    df.write.mode("errorifexists").format(fmt).save(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write Parquet, then return the written rows."""
    write_table(df, path)
    return spark.read.parquet(path)


def report_path(run_dir: str, name: str) -> str:
    """The path of a named output inside a run folder."""
    return posixpath.join(run_dir, name)


def write_report(spark: SparkSession, df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write a report as Parquet and as one JSON file; return the Parquet copy read back.

    Reports are small (one row per check, model or bin), so a single JSON
    file per report is cheap and easy to hand to other tools.
    """
    table = write_and_read_back(spark, df, report_path(run_dir, name))
    table.coalesce(1).write.mode("errorifexists").json(report_path(run_dir, f"{name}.json"))
    return table


def read_json_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON report back with an explicit schema (no inference)."""
    return spark.read.schema(schema).json(path)

"""Telemetry ingest and data-quality jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millsense.operators import quality
from millsense.sources.reports import new_run_dir, report_path, write_and_read_back, write_report
from millsense.sources.tables import read_table
from millsense.sources.telemetry import curate_telemetry, read_telemetry
from millsense.sources.telemetry_csv import read_telemetry_csv


def telemetry_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate raw telemetry (required columns, casts by name, NaN to NULL) and write it.

    Fails naming the missing columns before anything is written.
    """
    curated = curate_telemetry(read_table(spark, tables_dir, "telemetry"))
    run = new_run_dir(spark, "telemetry_ingest")
    return write_and_read_back(spark, curated, report_path(run, "telemetry_curated"))


def csv_telemetry_ingest(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read telemetry CSV files by their headings and write the typed reading table.

    Fails naming the missing headings before anything is written.
    """
    readings = read_telemetry_csv(spark, csv_path)
    run = new_run_dir(spark, "csv_telemetry_ingest")
    return write_and_read_back(spark, readings, report_path(run, "telemetry_curated"))


def data_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full audit in long form with a pass verdict; writes the report."""
    raw = read_table(spark, tables_dir, "telemetry")
    report = quality.data_quality_audit(raw, curate_telemetry(raw))
    run = new_run_dir(spark, "data_quality_audit")
    return write_report(spark, report, run, "data_quality_report")


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, stored columns, and missing values (NULL or NaN) per column and in total."""
    return quality.missing_values(read_telemetry(spark, tables_dir))


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of whole rows, of udi values and of product_id values."""
    return quality.duplicate_counts(read_table(spark, tables_dir, "telemetry"))


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of every stored product type value; odd spellings are values of their own."""
    return quality.category_distribution(read_telemetry(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per label with percentages and the normal-to-failure imbalance ratio."""
    return quality.class_balance(read_telemetry(spark, tables_dir))


def failure_mode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and rate of each failure-mode flag, of rows with any mode and of failed rows."""
    return quality.failure_mode_summary(read_telemetry(spark, tables_dir))


def label_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-flag disagreements: random-failure-only normals and failures without a mode."""
    return quality.label_consistency(read_telemetry(spark, tables_dir))


def bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the physical plausibility bounds, per sensor."""
    return quality.bound_violations(read_telemetry(spark, tables_dir))


def temperature_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose process temperature does not exceed the air temperature."""
    return quality.temperature_inversions(read_telemetry(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per sensor."""
    return quality.numeric_summary(read_telemetry(spark, tables_dir))


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric summary with sketch quartiles, for tables too large for exact ones."""
    return quality.approx_numeric_summary(read_telemetry(spark, tables_dir))


def machine_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine: readings, failures, missing sensors, bound violations and inversions, as one batch.

    The batch twin of the streaming quality counts: the stream's final table
    must equal this one, which makes it the reconciliation check for the stream.
    """
    from millsense.streaming.quality_counts import quality_counts

    counts = quality_counts(read_table(spark, tables_dir, "telemetry"))
    return counts.select(
        "machine_id",
        *[counts[c].cast("bigint").alias(c) for c in ("readings", "failures", "missing", "bound_violations", "inversions")],
    )

"""Profiling and feature jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millsense.functions.encoding import type_indicator_columns
from millsense.functions.features import feature_columns, require_columns
from millsense.operators import profile
from millsense.schema import DERIVED, LEAKAGE_COLUMNS, SENSORS, TYPE
from millsense.sources.reports import new_run_dir, write_report
from millsense.sources.tables import read_table
from millsense.sources.telemetry import curate_telemetry, read_telemetry


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its thermal gap, temperature ratio, spindle power and overstrain."""
    raw = read_table(spark, tables_dir, "telemetry")
    require_columns(raw, [TYPE, *SENSORS], "telemetry")
    curated = curate_telemetry(raw)
    return curated.select("udi", "machine_id", "read_at", TYPE, *SENSORS).withColumns(feature_columns())


def drop_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineered readings without identifiers, failure-mode flags or the label."""
    curated = read_telemetry(spark, tables_dir)
    kept = [c for c in curated.columns if c not in LEAKAGE_COLUMNS]
    return curated.withColumns(feature_columns()).select(*kept, *DERIVED)


def one_hot_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type indicators H, L, M per reading; anything but an exact level gives zeros."""
    curated = read_telemetry(spark, tables_dir)
    return curated.select("udi", TYPE, *[c.alias(n) for n, c in type_indicator_columns().items()])


def condition_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thermal gap, spindle power and overstrain of every reading with their dashboard status."""
    return profile.condition_indicators(read_telemetry(spark, tables_dir))


def type_condition_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product type: readings, failures and heat, power and overstrain breaches."""
    return profile.type_condition_breaches(read_telemetry(spark, tables_dir))


def failure_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled readings, failures and failure percentage for L, M and H."""
    return profile.failure_rate_by_type(read_telemetry(spark, tables_dir))


def medians_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of each sensor for normal and for failed readings."""
    return profile.medians_by_label(read_telemetry(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and points beyond them per sensor and label."""
    return profile.box_stats(read_telemetry(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair among the sensors and the label."""
    return profile.correlation_matrix(read_telemetry(spark, tables_dir))


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each sensor and the label with the label, ranked."""
    return profile.target_correlations(read_telemetry(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histograms of the sensors and the thermal gap with the automatic bin width."""
    return profile.histogram(read_telemetry(spark, tables_dir))


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density curves of the sensors and the gap, overall and per label."""
    return profile.kernel_density(read_telemetry(spark, tables_dir))


def operating_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating maps of normal and failed readings on three sensor planes, with torque p99."""
    return profile.operating_envelope(read_telemetry(spark, tables_dir))


def eda_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance, failure rate per type, medians per label and label correlations; writes the report."""
    report = profile.eda_profile(read_telemetry(spark, tables_dir))
    run = new_run_dir(spark, "eda_profile_report")
    return write_report(spark, report, run, "eda_profile_report")


"""Telemetry curation binds by name, keeps every row and fails on missing columns; features and validation edge cases."""

import math

import pytest
from pyspark.sql import functions as F
from table_checks import tables_dir

from millsense.functions.features import MissingColumnsError, feature_columns
from millsense.sources.telemetry import curate_telemetry

COLS = ("udi bigint, product_id string, type string, air_temp_k double, process_temp_k double, speed_rpm bigint, "
        "torque_nm double, tool_wear_min bigint, machine_failure int, twf int, hdf int, pwf int, osf int, rnf int")


def test_reordered_and_extra_columns_bind_by_name(spark):
    df = spark.createDataFrame([(1, "L1", "L", 300.0, float("nan"), 1500, 40.0, 100, 0, 0, 0, 0, 0, 0)], COLS)
    shuffled = df.select(*reversed(df.columns)).withColumn("extra", F.lit("x"))
    out = curate_telemetry(shuffled).first()
    assert out["udi"] == 1 and out["speed_rpm"] == 1500.0 and isinstance(out["tool_wear_min"], float)
    assert out["process_temp_k"] is None and out["extra"] == "x"


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([(1, "L1", "L", 300.0, 310.0, 1500, 40.0, 100, 0, 0, 0, 0, 0, 0)], COLS)
    with pytest.raises(MissingColumnsError) as err:
        curate_telemetry(df.drop("torque_nm", "rnf"))
    assert err.value.missing == ["torque_nm", "rnf"]


def test_feature_formulas(spark):
    df = spark.createDataFrame([(250.0, 312.5, 60.0, 50.0, 120.0), (0.0, 300.0, 30.0, 2.0, 3.0)],
                               "air_temp_k double, process_temp_k double, speed_rpm double, torque_nm double, tool_wear_min double")
    rows = df.select(*[c.alias(n) for n, c in feature_columns().items()]).collect()
    assert rows[0]["temp_diff_k"] == 62.5 and rows[0]["temp_ratio"] == 1.25
    assert rows[0]["power_w"] == pytest.approx(100 * math.pi) and rows[0]["overstrain"] == 6000.0
    assert rows[1]["temp_ratio"] is None and rows[1]["power_w"] == pytest.approx(2 * math.pi)


def test_report_written_as_parquet_and_json(spark):
    from millsense.plans import audit
    from millsense.sources.reports import read_json_report

    folder = tables_dir("sf0.001")
    report = audit.data_quality_audit(spark, folder)
    path = report.inputFiles()[0].rsplit("/", 1)[0]
    back = read_json_report(spark, path + ".json", "section string, item string, metric string, value double")
    assert back.count() == report.count() > 0
    verdict = report.where("section = 'verdict'").first()
    assert verdict["value"] in (0.0, 1.0)

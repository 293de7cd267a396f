"""Physical-plan properties: scoring adds no shuffle, filters reach the scan, columns are pruned."""

import pytest
from pyspark.sql import functions as F
from table_checks import tables_dir
from millsense.plans import audit, profile
from millsense.sources.tables import read_table


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_pruning_reach_the_scan(spark):
    plan = _plan(profile.type_condition_breaches(spark, tables_dir("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "product_id" not in schema and "machine_id" not in schema
    eligible = read_table(spark, tables_dir("sf0.001"), "telemetry").where(F.col("machine_failure").isin(0, 1))
    assert "In(machine_failure" in _plan(eligible).split("PushedFilters: ")[1].split("\n")[0]


@pytest.mark.parametrize(("job", "most"), [(audit.data_quality_audit, 3), (profile.eda_profile_report, 2)])
def test_reports_read_the_table_a_few_times(spark, monkeypatch, job, most):
    """Counts the scans of every plan that runs on the way to the report."""
    scans = []

    def checkpoint(frame, *args, inner=type(spark.range(1)).checkpoint, **kwargs):
        scans.append(_plan(frame).count("Scan parquet"))
        return inner(frame, *args, **kwargs)

    def write_report(session, frame, *args):
        scans.append(_plan(frame).count("Scan parquet"))
        return frame

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", checkpoint)
    monkeypatch.setattr(audit, "write_report", write_report)
    monkeypatch.setattr(profile, "write_report", write_report)
    job(spark, tables_dir("sf0.001"))
    # The formatted plan names a scan twice: in the tree and in its details.
    assert 0 < sum(scans) / 2 <= most

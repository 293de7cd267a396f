"""Early warnings, drift, outcomes and retraining against plain Python. All rows are made up for the tests."""

import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import tables_dir

from millsense.operators.drift import feature_drift
from millsense.operators.outcomes import mark_newest, settled_outcomes
from millsense.operators.run_ups import run_ups
from millsense.operators.survival import runs_between_failures
from millsense.plans import live

START = datetime(2026, 1, 5, tzinfo=UTC)


def minutes(n):
    return START + timedelta(minutes=n)


def plain(time):
    return None if time is None else time.replace(tzinfo=None)


@pytest.mark.parametrize("span_seconds", [60, 3600, 10**9])
def test_run_ups_match_brute_force(spark, span_seconds):
    """Few distinct times, so failures share instants with each other and with outliers; rows come in any order."""
    rng = random.Random(6)
    rows = [(f"m{rng.choice([0, 0, 0, 1, 2])}", minutes(rng.randrange(0, 900, 3)), rng.random() < 0.1, rng.random() < 0.2) for _ in range(700)]
    rows += [("quiet", minutes(5), False, True), ("once", minutes(5), True, True), ("once", None, True, True)]
    expected = set()
    for machine, end in {(m, t) for m, t, failed, _ in rows if failed and t}:
        own = [r for r in rows if r[0] == machine and r[1] is not None]
        before = max((t for _, t, failed, _ in own if failed and t < end), default=None)
        between = [r for r in own if r[1] < end and (before is None or r[1] > before)]
        warnings = [t for _, t, _, odd in between if odd]
        expected.add((machine, plain(end), plain(before), len(between), len(warnings), plain(min(warnings, default=None))))
    frame = spark.createDataFrame(rows, "machine_id string, read_at timestamp, failed boolean, is_anomaly boolean")
    found = run_ups(frame.repartition(5), span_seconds).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_early_warnings_cover_every_failure(spark):
    found = live.failure_early_warning(spark, tables_dir("sf0.001")).toPandas()
    assert found["udi"].is_unique and len(found) > 50 and (found["outliers"] <= found["readings"]).all()
    assert (found["first_warning_at"].isna() == (found["outliers"] == 0)).all()
    assert not (found["previous_failure_at"] >= found["failed_at"]).any()


def test_drift_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a, b = np.round(rng.normal(0, 1, 900), 1), np.round(rng.normal(0.4, 1.5, 500), 1)
    left = spark.createDataFrame([(float(x), float(x), 0.0, None) for x in a] + [(None, float("nan"), 0.0, None)], "x double, y double, z double, w double")
    right = spark.createDataFrame([(float(x), float(x) + 100, 0.0, 1.0) for x in b], left.schema)
    found = {r["feature"]: r for r in feature_drift(left, right, {c: F.col(c) for c in "xyzw"}).collect()}
    every = np.union1d(a, b)
    share = lambda side: np.searchsorted(np.sort(side), every, side="right") / len(side)
    assert found["x"]["drift"] == pytest.approx(np.abs(share(a) - share(b)).max(), abs=1e-12)
    assert (found["x"]["reference_n"], found["x"]["current_n"]) == (900, 500)
    assert found["x"]["current_mean"] == pytest.approx(b.mean())
    assert found["y"]["drift"] == 1 and found["z"]["drift"] == 0
    assert found["w"]["reference_n"] == 0 and found["w"]["drift"] is None and found["w"]["reference_mean"] is None


def test_latest_report_settles_an_outcome(spark):
    reports = [
        (1, 0, 10), (1, 1, 20),  # corrected
        (2, 1, 10), (2, 1, 10),  # delivered twice
        (3, 0, 10), (3, 1, 10),  # the latest reports disagree
        (4, None, 10), (5, 0, 10), (5, None, 30),  # an inconclusive inspection settles nothing
        (6, 0, 10), (6, 1, 10), (6, 0, 11),  # an earlier disagreement does not matter
    ]
    frame = spark.createDataFrame([(i, failed, minutes(at)) for i, failed, at in reports], "request_id long, failed int, observed_at timestamp")
    for order in (frame, frame.union(frame).orderBy(F.desc("observed_at"))):
        assert {tuple(r) for r in settled_outcomes(order).collect()} == {(1, 1), (2, 1), (5, 0), (6, 0)}


@pytest.mark.parametrize("rows", [0, 1, 4, 203])
def test_newest_share_is_exact(spark, rows):
    known = [(i, minutes(i * 7 % 5)) for i in range(rows)]
    marked = mark_newest(spark.createDataFrame(known, "request_id long, submitted_at timestamp").repartition(3), 0.2).collect()
    newest = sorted(known, key=lambda r: (r[1], r[0]), reverse=True)[: -(-rows // 5)]
    assert len(marked) == rows and {r["request_id"] for r in marked if r["newest"]} == {i for i, _ in newest}


def requests(spark, folder, rows, reports):
    """A folder with the given requests and outcomes beside the trained models."""
    texts = "air_temp_k string, process_temp_k string, speed_rpm string, torque_nm string, tool_wear_min string"
    sent = [(i, "m", at, "L", "300", "310", "1500", torque, wear) for i, at, torque, wear in rows]
    spark.createDataFrame(sent, f"request_id long, machine_id string, submitted_at timestamp, type string, {texts}").write.parquet(f"{folder}/scoring_requests.parquet")
    spark.createDataFrame(reports, "request_id long, failed int, observed_at timestamp").write.parquet(f"{folder}/request_outcomes.parquet")
    for name in ("model_params", "telemetry"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_live_quality_by_month(spark, tmp_path):
    rows = [(i, START + timedelta(days=i), "40", "100") for i in range(40)] + [(100, datetime(2026, 1, 31, 23, 59, tzinfo=UTC), "x", "1")]
    reports = [(i, int(i % 4 == 0), minutes(9)) for i in range(20)] + [(999, 1, minutes(9))]
    once = live.live_classifier_evaluation(spark, requests(spark, tmp_path / "once", rows, reports)).orderBy("month").collect()
    twice = live.live_classifier_evaluation(spark, requests(spark, tmp_path / "twice", rows[::-1] + rows, reports + reports)).orderBy("month").collect()
    assert once == twice
    assert [tuple(r)[:4] for r in once] == [(date(2026, 1, 1), 27, 20, 5), (date(2026, 2, 1), 13, 0, 0)]
    assert tuple(once[1])[4:] == (0.0, 0.0, 0.0, 0.0, 0.5, 0.0) and once[0]["roc_auc"] == 0.5


def test_holdout_takes_no_part_in_the_fit(spark, tmp_path):
    """Opposite outcomes of the newest requests change what is measured, but not the retrained model."""
    rows = [(i, minutes(i), "70" if i % 2 else "20", str(i)) for i in range(100)]
    found, models = [], []
    for name, flipped in (("kept", False), ("flipped", True)):
        reports = [(i, int(i % 2 == 1) ^ int(flipped and i >= 80), minutes(999)) for i in range(100)]
        result = live.retrain_on_outcomes(spark, requests(spark, tmp_path / name, rows, reports))
        found.append({r["model"]: r for r in result.collect()})
        run = result.inputFiles()[0].rsplit("/metrics/", 1)[0]
        stages = live.PipelineModel.load(f"{run}/retrained_model").stages
        models.append([*stages[2].getOrDefault("means"), *stages[-1].coefficients, stages[-1].intercept])
    assert np.allclose(models[0], models[1], rtol=1e-9)
    assert all(r["holdout"] == 20 and r["failures"] == 10 for side in found for r in side.values())
    assert found[0]["retrained"]["accuracy"] == pytest.approx(1 - found[1]["retrained"]["accuracy"])
    assert all(sum(r["selected"] for r in side.values()) == 1 for side in found)


@pytest.mark.parametrize("span_seconds", [3600, 10**9])
def test_runs_between_failures_match_brute_force(spark, span_seconds):
    rng = random.Random(8)
    rows = [(f"m{rng.choice([0, 0, 1, 2])}", minutes(rng.randrange(0, 9000, 20)), rng.random() < 0.3) for _ in range(300)]
    rows += [("quiet", minutes(5), False), ("once", minutes(5), True), ("once", None, True)]
    expected = []
    for machine in {r[0] for r in rows}:
        times = sorted({t for m, t, failed in rows if m == machine and failed and t})
        latest = max(t for m, t, _ in rows if m == machine and t)
        ends = [*times[1:], latest]
        expected += [((end - t) // timedelta(hours=1), t != times[-1]) for t, end in zip(times, ends)]
    frame = spark.createDataFrame(rows, "machine_id string, read_at timestamp, failed boolean").repartition(4)
    assert sorted(map(tuple, runs_between_failures(frame, span_seconds).collect())) == sorted(expected)


def test_calibration_is_the_best_rising_function(spark, tmp_path):
    """Against the max-min formula of isotonic regression; requests without an outcome lie between or beyond the others."""
    rng = random.Random(9)
    rows = [(i, minutes(i), str(20 + i % 50), str(10 * (i % 23))) for i in range(120)]
    reports = [(i, int(rng.random() < (i % 50) / 50), minutes(999)) for i in range(90)]
    found = live.calibrated_risk(spark, requests(spark, tmp_path / "known", rows + rows[:9], reports + reports[:5])).collect()
    assert len(found) == 120
    outcome = {i: failed for i, failed, _ in reports}
    groups = {}
    for r in found:
        if r["request_id"] in outcome:
            groups.setdefault(r["failure_probability"], []).append(outcome[r["request_id"]])
    at = sorted(groups)
    mean = lambda a, b: np.mean([y for p in at[a : b + 1] for y in groups[p]])
    best = [max(min(mean(a, b) for b in range(i, len(at))) for a in range(i + 1)) for i in range(len(at))]
    for r in found:
        assert r["calibrated_probability"] == pytest.approx(np.interp(r["failure_probability"], at, best), abs=1e-9)
    unknown = live.calibrated_risk(spark, requests(spark, tmp_path / "unknown", rows, [])).collect()
    assert len(unknown) == 120 and all(r["calibrated_probability"] is None and r["risk_level"] is None for r in unknown)

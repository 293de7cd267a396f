"""Exact stratified split and folds: quotas, determinism and partition independence."""

from pyspark.sql import functions as F

from millsense.operators import split as split_ops


def _readings(spark, n0, n1):
    rows = [(i, 0) for i in range(n0)] + [(n0 + i, 1) for i in range(n1)]
    return spark.createDataFrame(rows, "udi bigint, machine_failure int")


def test_quotas_for_a_known_class_mix():
    assert split_ops.train_quotas({0: 9661, 1: 339}, 0.2) == {0: 7729, 1: 271}
    assert split_ops.train_quotas({0: 1, 1: 0}, 0.2) == {0: 0, 1: 0}
    q = split_ops.train_quotas({0: 7, 1: 3}, 0.25)
    assert sum(q.values()) == 10 - 3


def test_split_sizes_and_partition_independence(spark):
    df = _readings(spark, 9661, 339)
    a = split_ops.stratified_split(df.repartition(7), 0.2, 42, counts={0: 9661, 1: 339})
    b = split_ops.stratified_split(df.repartition(3).orderBy(F.rand(5)), 0.2, 42, counts={0: 9661, 1: 339})
    summary = {r["split"]: r for r in split_ops.split_summary(spark, {0: 9661, 1: 339}, 0.2).collect()}
    sides = {(r["split"], r["machine_failure"]): r["count"] for r in a.groupBy("split", "machine_failure").count().collect()}
    assert sides == {(side, label): summary[side][name] for side in summary for label, name in enumerate(["normals", "failures"])}
    assert (summary["train"]["normals"], summary["train"]["failures"]) == (7729, 271)
    assert (summary["test"]["normals"], summary["test"]["failures"]) == (1932, 68)
    assert summary["train"]["imbalance_ratio"] == 28.52 and summary["test"]["imbalance_ratio"] == 28.41
    left = {(r["udi"], r["split"]) for r in a.collect()}
    right = {(r["udi"], r["split"]) for r in b.collect()}
    assert left == right
    c = split_ops.stratified_split(df, 0.2, 7, counts={0: 9661, 1: 339})
    assert {(r["udi"], r["split"]) for r in c.collect()} != left


def test_folds_keep_class_ratio(spark):
    df = _readings(spark, 103, 12)
    folds = split_ops.stratified_folds(df.repartition(4), 5, 42, counts={0: 103, 1: 12})
    sizes = {(r["machine_failure"], r["fold"]): r["count"] for r in folds.groupBy("machine_failure", "fold").count().collect()}
    for f in range(5):
        assert sizes[(0, f)] == sum(1 for p in range(103) if p % 5 == f)
        assert sizes.get((1, f), 0) == sum(1 for p in range(103, 115) if p % 5 == f)


def test_eligibility_rules(spark):
    # made-up readings: a repeat, a corrected re-send, a tie, bad type, NaN sensor
    from millsense.sources.telemetry import curate_telemetry

    base = dict(product_id="L1", air_temp_k=300.0, process_temp_k=310.0, speed_rpm=1500, torque_nm=40.0,
                tool_wear_min=10, machine_failure=0, twf=0, hdf=0, pwf=0, osf=0, rnf=0, machine_id="MC-1")
    import datetime as dt

    t0 = dt.datetime(2026, 1, 5, 0, 0)
    rows = [
        dict(base, udi=1, type="L", read_at=t0),
        dict(base, udi=1, type="L", read_at=t0),  # exact repeat counts once
        dict(base, udi=2, type="L", read_at=t0),
        dict(base, udi=2, type="L", torque_nm=41.0, read_at=t0 + dt.timedelta(hours=1)),  # later correction wins
        dict(base, udi=3, type="M", read_at=t0),
        dict(base, udi=3, type="M", torque_nm=41.0, read_at=t0),  # tie at the latest time: dropped
        dict(base, udi=4, type="l", read_at=t0),  # lower-case type is not eligible
        dict(base, udi=5, type="H", air_temp_k=float("nan"), read_at=t0),  # NaN sensor
        dict(base, udi=None, type="H", read_at=t0),
    ]
    schema = ("udi bigint, product_id string, type string, air_temp_k double, process_temp_k double, speed_rpm bigint, "
              "torque_nm double, tool_wear_min bigint, machine_failure int, twf int, hdf int, pwf int, osf int, rnf int, "
              "machine_id string, read_at timestamp")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    out = {r["udi"]: r["torque_nm"] for r in split_ops.eligible_readings(curate_telemetry(df)).collect()}
    assert out == {1: 40.0, 2: 41.0}


def _telemetry(spark, copies):
    """Made-up readings: 500 plain ones, one delivered many times, a corrected one, and one sent twice with different values at one time."""
    row = "id AS udi, 'L' AS type, 300D AS air_temp_k, 310D AS process_temp_k, 1500D AS speed_rpm, 40D AS torque_nm, {} AS tool_wear_min, 0 AS machine_failure, {} AS read_at"
    early, late = "timestamp'2024-01-01 00:00:00'", "timestamp'2024-01-02 00:00:00'"
    rows = spark.range(500).selectExpr(*row.format("1D", "CAST(NULL AS TIMESTAMP)").split(", "))
    for key, wear, at, times in [(500, 1, late, copies), (500, 9, early, copies), (501, 1, early, 1), (501, 2, late, 2), (502, 1, late, 1), (502, 2, late, 1)]:
        rows = rows.union(spark.range(times).selectExpr(f"{key}L AS id").selectExpr(*row.format(f"{wear}D", at).split(", ")))
    return rows


def test_eligible_readings_take_one_shuffle(spark):
    found = split_ops.eligible_readings(_telemetry(spark, 3))
    assert {r["udi"]: r["tool_wear_min"] for r in found.collect()} == {i: 1 for i in range(501)} | {501: 2}
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange ") == 1


def test_copies_of_a_crowded_reading_count_once(spark):
    found = split_ops.eligible_readings(_telemetry(spark, 400), rows_per_task=100)
    assert sorted((r["udi"], r["tool_wear_min"]) for r in found.collect()) == [(i, 1) for i in range(501)] + [(501, 2)]
    assert found.rdd.getNumPartitions() > 8

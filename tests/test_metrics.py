"""Evaluation metrics on small hand-built tables with known answers."""

import pytest

from millsense.operators import metrics
from millsense.operators.common import in_ranges


def _log(spark, rows):
    return spark.createDataFrame(rows, "model string, label int, prediction int, probability double")


def _expand(model, tn, fp, fn, tp):
    return (
        [(model, 0, 0, 0.1)] * tn + [(model, 0, 1, 0.9)] * fp + [(model, 1, 0, 0.1)] * fn + [(model, 1, 1, 0.9)] * tp
    )


def test_auc_and_average_precision_worked_example(spark):
    df = _log(spark, [("m", 0, 0, 0.1), ("m", 0, 0, 0.4), ("m", 1, 0, 0.35), ("m", 1, 1, 0.8)])
    assert metrics.roc_auc(df).first()["roc_auc"] == 0.75
    assert metrics.average_precision(df).first()["average_precision"] == 0.8333


def test_binary_metrics_from_counts(spark):
    df = _log(spark, _expand("rf", 1929, 3, 12, 56))
    row = metrics.binary_metrics(df).first()
    assert (row["accuracy"], row["precision"], row["recall"], row["f1"]) == (0.9925, 0.9492, 0.8235, 0.8819)
    df2 = _log(spark, _expand("lr", 1657, 275, 8, 60))
    row = metrics.binary_metrics(df2).first()
    assert (row["accuracy"], row["precision"], row["recall"], row["f1"]) == (0.8585, 0.1791, 0.8824, 0.2978)


def test_classification_report_averages(spark):
    df = _log(spark, _expand("rf", 1929, 3, 12, 56))
    rows = {r["row"]: r for r in metrics.classification_report(df).collect()}
    assert rows["macro avg"]["f1"] == pytest.approx(0.9390083985, abs=1e-10)
    assert rows["weighted avg"]["f1"] == pytest.approx(0.9922429661, abs=1e-10)
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["support"] == 2000
    assert rows["1"]["support"] == 68 and rows["0"]["support"] == 1932


def test_degenerate_models(spark):
    # one class only, no predicted positives, all scores equal
    df = _log(spark, [("a", 0, 0, 0.5), ("a", 0, 0, 0.5), ("b", 1, 0, 0.3), ("b", 0, 0, 0.3)])
    auc = {r["model"]: r["roc_auc"] for r in metrics.roc_auc(df).collect()}
    ap = {r["model"]: r["average_precision"] for r in metrics.average_precision(df).collect()}
    bm = {r["model"]: r for r in metrics.binary_metrics(df).collect()}
    assert auc == {"a": 0.5, "b": 0.5}
    assert ap["a"] == 0.0 and ap["b"] == 0.5
    assert bm["b"]["precision"] == 0.0 and bm["b"]["f1"] == 0.0
    roc = metrics.roc_curve(df).where("model = 'a'").orderBy("point").collect()
    assert roc[0]["tpr"] is None and roc[1]["fpr"] == 1.0


def test_curves_match_running_sums(spark):
    rows = [("m", i % 2, 0, round((i * 37 % 101) / 100, 2)) for i in range(400)] + [("m", 1, 0, None)]
    df = _log(spark, rows)
    pts = metrics.roc_curve(df).orderBy("point").collect()
    scored = [(p, y) for (_m, y, _pr, p) in rows if p is not None]
    P = sum(y for _, y in scored)
    N = len(scored) - P
    distinct = sorted({p for p, _ in scored}, reverse=True)
    assert len(pts) == len(distinct) + 1
    tp = fp = 0
    for k, s in enumerate(distinct, start=1):
        tp += sum(1 for p, y in scored if p == s and y == 1)
        fp += sum(1 for p, y in scored if p == s and y == 0)
        assert pts[k]["threshold"] == s
        assert pts[k]["tpr"] == pytest.approx(tp / P) and pts[k]["fpr"] == pytest.approx(fp / N)
    pr = metrics.pr_curve(df).orderBy("point").collect()
    assert pr[-1]["precision"] == 1.0 and pr[-1]["recall"] == 0.0 and pr[-1]["threshold"] is None


def test_selection_skips_unweighted_and_breaks_ties_by_order(spark):
    rows = _expand("Logistic Regression (Unweighted)", 10, 0, 0, 10)
    rows += _expand("Random Forest", 10, 1, 1, 9) + _expand("Logistic Regression (Balanced)", 10, 1, 1, 9)
    best = metrics.select_best_model(_log(spark, rows)).collect()
    assert [r["model"] for r in best] == ["Logistic Regression (Balanced)"]


def test_rules_on_probability(spark):
    df = spark.createDataFrame(
        [(1, 0, 0.19996), (2, 0, 0.20), (3, 0, 0.5), (4, 0, 0.55), (5, 0, 0.60), (6, 1, 0.01), (7, 0, None)],
        "id int, prediction int, p double",
    )
    from pyspark.sql import functions as F

    out = {
        r["id"]: (r["tier"], r["alert"])
        for r in df.select(
            "id",
            metrics.risk_level(F.col("p")).alias("tier"),
            metrics.alert_status(F.col("prediction"), F.col("p")).alias("alert"),
        ).collect()
    }
    assert out[1] == ("Low", "NOMINAL HEALTH")
    assert out[2] == ("Medium", "ELEVATED RISK")
    assert out[3] == ("Medium", "FAILURE WARNING")
    assert out[5] == ("High", "FAILURE WARNING")
    assert out[6] == ("Low", "FAILURE WARNING")
    assert out[7] == (None, None)


def test_model_without_scores_gets_the_areas_of_a_blind_one(spark):
    df = _log(spark, [("seen", 1, 1, 0.9), ("seen", 0, 0, 0.1), ("unseen", 1, 1, None), ("unseen", 0, 0, None)])
    found = {r["model"]: (r["roc_auc"], r["average_precision"], r["f1"]) for r in metrics.compare_models(df).collect()}
    assert found == {"seen": (1.0, 1.0, 1.0), "unseen": (0.5, 0.0, 1.0)}


def test_scores_near_zero_are_spread_over_ranges(spark):
    """Nearly all scores lie below 0.001, as those of a rare class do."""
    df = spark.range(40_000).selectExpr("'m' AS model", "int(id % 50 = 0) AS label", "0 AS prediction", "id / 5e7 AS probability")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows share a range
    try:
        counted = in_ranges(df, ["model", "probability"]).groupBy("_range").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(counted) > 1 and max(r["count"] for r in counted) < 0.5 * 40_000
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(0.4994, abs=2e-4)

"""Jobs that follow models in use: early warnings, drift, live quality and retraining on outcomes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millsense.functions.encoding import type_indicator_columns
from millsense.functions.features import feature_columns
from millsense.operators import metrics
from millsense.operators import requests as req
from millsense.operators import training as tr
from millsense.operators.common import in_even_tasks
from millsense.operators.drift import feature_drift
from millsense.operators.outcomes import mark_newest, settled_outcomes
from millsense.operators.preprocess import linear_preprocessor
from millsense.operators.run_ups import run_ups
from millsense.operators.scoring import Classifier, with_failure_probability
from millsense.operators.split import class_counts
from millsense.operators.survival import runs_between_failures, survival_curve
from millsense.plans.outliers import score_rows
from millsense.plans.training import eligible_table
from millsense.schema import CLASSIFIER_FEATURES, KEY, LABEL, SENSORS, TYPE
from millsense.sources.models import load_failure_classifier, load_outlier_forest
from millsense.sources.reports import new_run_dir, report_path, write_and_read_back
from millsense.sources.tables import read_table

HOLDOUT_SHARE = 0.2


def failure_early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every failure, the outlier readings that the same machine gave since its previous one."""
    rows = eligible_table(spark, tables_dir).where("read_at IS NOT NULL")
    scored = score_rows(spark, rows, load_outlier_forest(spark, tables_dir)).select(
        KEY, "machine_id", "read_at", (F.col(LABEL) == 1).alias("failed"), "is_anomaly"
    )
    scored = write_and_read_back(spark, scored, report_path(new_run_dir(spark, "failure_early_warning"), "scored"))
    failures = scored.where("failed").select(KEY, "machine_id", F.col("read_at").alias("failed_at"))
    return failures.join(run_ups(scored), ["machine_id", "failed_at"]).select(
        KEY, "machine_id", "failed_at", "previous_failure_at", "readings", "outliers", "first_warning_at"
    )


def time_between_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of machines still running so many hours after a failure, to plan inspection intervals."""
    readings = eligible_table(spark, tables_dir).select("machine_id", "read_at", (F.col(LABEL) == 1).alias("failed"))
    return survival_curve(runs_between_failures(readings))


def _valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    distinct = req.distinct_requests(read_table(spark, tables_dir, "scoring_requests"))
    return req.validate(distinct, keep=["submitted_at"]).where("is_valid").drop("is_valid", "errors")


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the requests' readings have drifted from the telemetry that models are trained on."""
    columns = type_indicator_columns() | {s: F.col(s) for s in SENSORS} | feature_columns()
    features = {name: columns[name] for name in CLASSIFIER_FEATURES}
    return feature_drift(eligible_table(spark, tables_dir), _valid_requests(spark, tables_dir), features)


def _with_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests with their ``label``, NULL where the outcome is not known."""
    outcomes = settled_outcomes(read_table(spark, tables_dir, "request_outcomes"))
    return _valid_requests(spark, tables_dir).join(outcomes, "request_id", "left")


def _predicted(rows: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows with ``prediction`` and rounded ``probability``."""
    columns = req.outcome_columns(F.col("_p"))
    return with_failure_probability(rows, classifier).withColumns(
        {"prediction": columns["predicted_failure"], "probability": columns["failure_probability"]}
    )


METRICS = {"accuracy": 0.0, "precision": 0.0, "recall": 0.0, "f1": 0.0, "roc_auc": 0.5, "average_precision": 0.0}


def _or_undefined() -> list:
    """The six metrics, with the values they take where there is nothing to measure."""
    return [F.coalesce(name, F.lit(value)).alias(name) for name, value in METRICS.items()]


def live_classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the saved classifier on live requests whose outcome is known, by month of submission (UTC)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / 86_400_000_000).cast("int"))
    rows = _predicted(_with_outcomes(spark, tables_dir), load_failure_classifier(spark, tables_dir))
    rows = rows.select(F.trunc(day, "month").alias("month"), "label", "prediction", "probability")
    rows = write_and_read_back(spark, rows, report_path(new_run_dir(spark, "live_classifier_evaluation"), "scored_requests"))
    counts = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("requests"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("failures")
    )
    measured = metrics.six_metrics(rows.where("label IS NOT NULL"), "month").withColumnRenamed("model", "month")
    return counts.join(measured, "month", "left").select("month", "requests", "labelled", "failures", *_or_undefined())


def calibrated_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request with its failure probability corrected by what became of past requests.

    The calibration is an isotonic regression on all requests with a known
    outcome, saved for later scoring. It is fitted on one weighted row per
    distinct probability (four decimals), so its size does not grow with the
    table. Without any known outcome, calibrated probability and risk are NULL.
    """
    run = new_run_dir(spark, "calibrated_risk")
    scored = _predicted(_with_outcomes(spark, tables_dir), load_failure_classifier(spark, tables_dir))
    scored = scored.select("request_id", "label", F.col("probability").alias("failure_probability"))
    scored = write_and_read_back(spark, scored, report_path(run, "scored_requests"))
    known = scored.where("label IS NOT NULL").groupBy("failure_probability").agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    calibrated = F.col("calibrated_probability")
    if known.isEmpty():
        scored = scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    else:
        path = report_path(run, "calibration")
        regression = IsotonicRegression(featuresCol="failure_probability", weightCol="weight", predictionCol="calibrated_probability")
        regression.fit(known).write().save(path)
        scored = IsotonicRegressionModel.load(path).transform(scored)
    risk = F.when(calibrated.isNotNull(), req.outcome_columns(F.round(calibrated, 4))["risk_level"])
    return scored.select("request_id", "failure_probability", calibrated, risk.alias("risk_level"))


def retrain_on_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved classifier against one retrained with past outcomes, both measured on the newest fifth of them.

    The retrained classifier is fitted on all eligible readings and the other
    labelled requests, and saved with its preprocessor.
    """
    run = new_run_dir(spark, "retrain_on_outcomes")
    labelled = _with_outcomes(spark, tables_dir).where("label IS NOT NULL")
    labelled = write_and_read_back(spark, mark_newest(labelled, HOLDOUT_SHARE), report_path(run, "labelled_requests"))
    inputs = [TYPE, *SENSORS]
    readings = eligible_table(spark, tables_dir).select(*inputs, F.col(LABEL).cast("double").alias("label"))
    known = readings.union(labelled.where("NOT newest").select(*inputs, F.col("label").cast("double")))
    known = write_and_read_back(spark, known, report_path(run, "training_rows"))
    prepared = linear_preprocessor().fit(known)
    counts = class_counts(known, "label")
    even = in_even_tasks(known, sum(counts.values()), F.monotonically_increasing_id())
    fitted = tr.logistic_fit(prepared.transform(even).select("features", "label"), True, counts)
    path = report_path(run, "retrained_model")
    PipelineModel(stages=[*prepared.stages, fitted]).write().save(path)

    holdout = labelled.where("newest").select("label", *inputs)
    models = {"deployed": load_failure_classifier(spark, tables_dir), "retrained": PipelineModel.load(path)}
    scored = [_predicted(holdout, model).select(F.lit(name).alias("model"), "label", "prediction", "probability") for name, model in models.items()]
    scored = write_and_read_back(spark, scored[0].union(scored[1]), report_path(run, "scored_holdout"))
    held, failed = holdout.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    names = spark.createDataFrame([(name,) for name in models], "model string")
    measured = names.join(metrics.six_metrics(scored), "model", "left").select("model", *_or_undefined())
    measured = write_and_read_back(spark, measured, report_path(run, "metrics"))
    f1 = {row["model"]: row["f1"] for row in measured.collect()}
    winner = "retrained" if f1["retrained"] > f1["deployed"] else "deployed"
    counts = F.lit(held).cast("bigint").alias("holdout"), F.lit(failed).cast("bigint").alias("failures")
    return measured.select("model", *counts, *METRICS, (F.col("model") == winner).alias("selected"))

"""Evaluation jobs over the logged holdout predictions (``prediction_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millsense.operators import metrics
from millsense.sources.reports import new_run_dir, write_report
from millsense.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false negatives and positives of each logged model."""
    cm = metrics.confusion_counts(_log(spark, tables_dir))
    return cm.select("model", *[F.col(c).cast("bigint") for c in ("tn", "fp", "fn", "tp")])


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the failure class per logged model."""
    return metrics.binary_metrics(_log(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages per model."""
    return metrics.classification_report(_log(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of each logged model, one per distinct score, from the origin."""
    return metrics.roc_curve(_log(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under each logged model's ROC curve, ties counting half."""
    return metrics.roc_auc(_log(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points per distinct score with the end point and the prevalence baseline."""
    return metrics.pr_curve(_log(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-sum average precision of each logged model."""
    return metrics.average_precision(_log(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six metrics per logged model, ranked by F1; writes the comparison report."""
    table = metrics.compare_models(_log(spark, tables_dir))
    run = new_run_dir(spark, "compare_models")
    return write_report(spark, table, run, "model_comparison")


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployable logged model with the best holdout F1."""
    return metrics.select_best_model(_log(spark, tables_dir))


def risk_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High, Medium or Low tier of every logged failure probability."""
    log = _log(spark, tables_dir)
    return log.select("log_id", "probability", metrics.risk_level(F.col("probability")).alias("risk_level"))


def alert_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator alert (failure warning, elevated risk, nominal) of every logged prediction."""
    log = _log(spark, tables_dir)
    return log.select("log_id", metrics.alert_status(F.col("prediction"), F.col("probability")).alias("status"))

"""Classifier evaluation over a table of (model, label, prediction, score) rows.

Counts are grouped aggregations. Curves need running sums of positives and
negatives over distinct scores from the highest down; those come from
:func:`millsense.operators.common.running_totals` over ranges that hold about
equally many scores, so no single task holds a whole model's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millsense.functions.numeric import div_or_zero
from millsense.operators.common import in_ranges, running_totals

# Candidates for the deployed model, in tie-break order; the unweighted
# logistic regression is never deployed.
SELECTION_CANDIDATES = ["Logistic Regression (Balanced)", "Random Forest", "XGBoost"]


def confusion_counts(df: DataFrame, model="model", label="label", pred="prediction") -> DataFrame:
    """tn, fp, fn, tp per model over every row."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(model).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def _rates(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    return {
        "accuracy": div_or_zero(tp + tn, tp + tn + fp + fn),
        "precision": div_or_zero(tp, tp + fp),
        "recall": div_or_zero(tp, tp + fn),
        "f1": div_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(df: DataFrame, model="model") -> DataFrame:
    """Accuracy, precision, recall and F1 of the failure class, 4 dp."""
    cm = confusion_counts(df, model)
    rates = _rates(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return cm.select(F.col(model).alias("model"), *[F.round(v, 4).alias(k) for k, v in rates.items()])


def classification_report(df: DataFrame, model="model") -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows."""
    cm = confusion_counts(df, model)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    c1 = _rates(tn, fp, fn, tp)
    c0 = _rates(tp, fn, fp, tn)  # class 0 taken as positive swaps the roles
    s0, s1 = tn + fp, tp + fn

    def row(name: str, p: Column | None, r: Column | None, f: Column, s: Column) -> Column:
        null = F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("row"),
            (null if p is None else p.cast("double")).alias("precision"),
            (null if r is None else r.cast("double")).alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(metric: str) -> Column:
        return div_or_zero(c0[metric] * s0 + c1[metric] * s1, n)

    rows = F.array(
        row("0", c0["precision"], c0["recall"], c0["f1"], s0),
        row("1", c1["precision"], c1["recall"], c1["f1"], s1),
        row("accuracy", None, None, c1["accuracy"], n),
        row(
            "macro avg",
            (c0["precision"] + c1["precision"]) / 2,
            (c0["recall"] + c1["recall"]) / 2,
            (c0["f1"] + c1["f1"]) / 2,
            n,
        ),
        row("weighted avg", weighted("precision"), weighted("recall"), weighted("f1"), n),
    )
    return cm.select(F.col(model).alias("model"), F.inline(rows))


# ---------------------------------------------------------------- score curves


def score_counts(df: DataFrame, model="model", label="label", score="probability") -> DataFrame:
    """Per model and distinct score: positives, negatives and running sums from the top.

    Columns: model, score, pos, neg, tp, fp, point (1 for the highest score), P, N.
    """
    scored = df.where(F.col(score).isNotNull())
    grouped = scored.groupBy(F.col(model).alias("model"), F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    ).withColumn("one", F.lit(1).cast("bigint"))
    # One row per model and distinct score, written once for the branches below.
    grouped = in_ranges(grouped, ["model", "score"])
    cum = running_totals(grouped, ["model"], "score", ["pos", "neg", "one"], F.col("_range"), descending=True)
    totals = grouped.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, on="model").select(
        "model",
        "score",
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        F.col("cum_one").cast("int").alias("point"),
        "P",
        "N",
    )


def roc_curve(df: DataFrame, **cols) -> DataFrame:
    """(0, 0) then one point per distinct score, highest first; collinear points kept."""
    sc = score_counts(df, **cols)
    totals = sc.select("model", "P", "N").distinct()
    origin = totals.select(
        "model",
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.try_divide(F.lit(0.0), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.lit(0.0), F.col("P").cast("double")).alias("tpr"),
    )
    points = sc.select(
        "model",
        "point",
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    return origin.unionByName(points).select(
        "model", F.col("point").cast("int"), "threshold", "fpr", "tpr"
    )


def score_areas(df: DataFrame, model="model", **cols) -> DataFrame:
    """Both areas of every model: ``roc_auc``, ties counting half, and ``average_precision``, 4 dp.

    The first is the trapezoid area under the ROC curve, 0.5 when a class is
    absent; the second the sum of recall gain x precision, 0 without positives.
    A model without any score gets these two values too.
    """
    sc = score_counts(df, model=model, **cols)
    gain = F.when(F.col("pos") > 0, F.col("pos") / F.col("P") * F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(0.0))
    sums = sc.groupBy("model").agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("s"),
        F.sum(gain).alias("gain"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    pn = (F.col("P") * F.col("N")).cast("double")
    every = df.select(F.col(model).alias("model")).distinct()
    return every.join(sums, "model", "left").select(
        "model",
        F.round(F.when(pn > 0, F.col("s") / pn).otherwise(F.lit(0.5)), 4).alias("roc_auc"),
        F.round(F.when(F.col("P") > 0, F.col("gain")).otherwise(F.lit(0.0)), 4).alias("average_precision"),
    )


def roc_auc(df: DataFrame, **cols) -> DataFrame:
    """Area under each model's ROC curve, as :func:`score_areas` gives it."""
    return score_areas(df, **cols).select("model", "roc_auc")


def pr_curve(df: DataFrame, **cols) -> DataFrame:
    """Precision and recall per distinct score, the (recall 0, precision 1) end point and the baseline."""
    sc = score_counts(df, **cols)
    baseline = F.try_divide(F.col("P").cast("double"), (F.col("P") + F.col("N")).cast("double"))
    points = sc.select(
        "model",
        "point",
        F.col("score").alias("threshold"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("recall"),
        baseline.alias("baseline"),
    )
    ends = sc.groupBy("model").agg(
        (F.max("point") + 1).alias("point"), F.first("P").alias("P"), F.first("N").alias("N")
    ).select(
        "model",
        "point",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
        baseline.alias("baseline"),
    )
    return points.unionByName(ends).select(
        "model", F.col("point").cast("int"), "threshold", "precision", "recall", "baseline"
    )


def average_precision(df: DataFrame, **cols) -> DataFrame:
    """Average precision of each model, as :func:`score_areas` gives it."""
    return score_areas(df, **cols).select("model", "average_precision")


# ---------------------------------------------------------------- model comparison


def six_metrics(df: DataFrame, model="model") -> DataFrame:
    """Accuracy, precision, recall, F1 and both areas of every model, 4 dp."""
    return binary_metrics(df, model).join(score_areas(df, model), "model")


def compare_models(df: DataFrame) -> DataFrame:
    """Six holdout metrics per model, ranked by rounded F1 descending, then by name."""
    metrics = six_metrics(df)
    # One row per model: ranking them together is bounded by the model count.
    order = Window.orderBy(F.col("f1").desc(), F.col("model").asc())
    return metrics.select(
        "model",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "average_precision",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def select_best_model(df: DataFrame, candidates: list[str] | None = None) -> DataFrame:
    """The candidate with the highest rounded F1, earlier candidates winning ties."""
    candidates = candidates or SELECTION_CANDIDATES
    position = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col("model"))
    scored = binary_metrics(df.where(F.col("model").isin(candidates))).select(
        "model", "f1", position.alias("pos")
    )
    return scored.orderBy(F.col("f1").desc(), F.col("pos").asc()).limit(1).select("model", "f1")


# ---------------------------------------------------------------- rules on probabilities


def risk_level(p: Column) -> Column:
    """High at p >= 0.60, Medium at p >= 0.20, else Low, on the unrounded value."""
    return F.when(p >= 0.60, "High").when(p >= 0.20, "Medium").when(p.isNotNull(), "Low")


def alert_status(prediction: Column, p: Column) -> Column:
    """Operator alert: failure warning on a predicted failure or p >= 0.50."""
    return (
        F.when((prediction == 1) | (p >= 0.50), "FAILURE WARNING")
        .when(p >= 0.20, "ELEVATED RISK")
        .when(p.isNotNull(), "NOMINAL HEALTH")
    )

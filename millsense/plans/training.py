"""Splitting, feature preparation and model jobs over the telemetry table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millsense.operators import split as split_ops
from millsense.operators.preprocess import (
    SCALED_SUFFIX,
    PopulationScaler,
    feature_arrays,
    fit_preprocessors,
)
from millsense.schema import KEY, LABEL, NUMERIC_FEATURES
from millsense.sources.reports import new_run_dir, report_path, write_and_read_back, write_table
from millsense.sources.telemetry import read_telemetry

TEST_SHARE = 0.2
SEED = 42
FOLDS = 5


@dataclass
class Prepared:
    """Eligible readings with their split, and the class counts behind the quotas."""

    eligible: DataFrame
    split: DataFrame  # eligible columns + split
    counts: dict[int, int]
    train_counts: dict[int, int]


def eligible_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible readings, written once per input table to the shared registry and reread.

    Splits, folds, scaling and tuning all start from this table; writing it
    once cuts their lineage back to the raw scan and de-duplication shuffle.
    The registry key covers the input's path, size and modification time.
    """
    from millsense.plans.registry import materialize, registry_dir

    return materialize(
        spark,
        registry_dir(spark, tables_dir, "eligible"),
        "eligible",
        lambda: split_ops.eligible_readings(read_telemetry(spark, tables_dir)),
    )


def prepare(spark: SparkSession, tables_dir: str, test_share: float = TEST_SHARE, seed: int = SEED) -> Prepared:
    """Eligible readings, their exact stratified split and the class counts behind the quotas."""
    eligible = eligible_table(spark, tables_dir)
    counts = split_ops.class_counts(eligible)
    split = split_ops.stratified_split(eligible, test_share, seed, counts=counts)
    train_counts = split_ops.train_quotas(counts, test_share)
    return Prepared(eligible, split, counts, train_counts)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible udi with its label and side; writes the split summary report."""
    prep = prepare(spark, tables_dir)
    run = new_run_dir(spark, "stratified_split")
    assigned = write_and_read_back(
        spark,
        prep.split.select(F.col(KEY), F.col(LABEL).cast("int").alias("label"), "split"),
        report_path(run, "split"),
    )
    write_table(split_ops.split_summary(spark, prep.counts, TEST_SHARE), report_path(run, "split_summary"))
    return assigned


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, normals, failures, failure percentage and imbalance per side of the split."""
    return split_ops.split_summary(spark, split_ops.class_counts(eligible_table(spark, tables_dir)), TEST_SHARE)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training udi with its label and fold 0-4."""
    prep = prepare(spark, tables_dir)
    train = prep.split.where(F.col("split") == "train")
    folds = split_ops.stratified_folds(train, FOLDS, SEED, counts=prep.train_counts)
    return folds.select(F.col(KEY), F.col(LABEL).cast("int").alias("label"), "fold")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weight per label and the positive-class weight, from training counts."""
    prep = prepare(spark, tables_dir)
    rows = split_ops.class_weight_table(prep.train_counts)
    schema = "label int, count bigint, balanced_weight double, pos_weight double"
    return spark.createDataFrame(rows, schema)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine numeric features of every eligible reading, z-scored on all eligible readings."""
    eligible = eligible_table(spark, tables_dir)
    from millsense.operators.preprocess import PhysicalFeatures

    feats = PhysicalFeatures().transform(eligible)
    scaled_cols = [f"{c}{SCALED_SUFFIX}" for c in NUMERIC_FEATURES]
    scaler = PopulationScaler(inputCols=NUMERIC_FEATURES, outputCols=scaled_cols).fit(feats)
    return scaler.transform(feats).select(KEY, *[F.col(z).alias(c) for c, z in zip(NUMERIC_FEATURES, scaled_cols)])


def feature_preprocessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-feature arrays, unscaled and standardised; saves both fitted preprocessors."""
    eligible = eligible_table(spark, tables_dir)
    from millsense.operators.preprocess import PopulationScalerModel

    run = new_run_dir(spark, "feature_preprocessor")
    tree, linear = fit_preprocessors(eligible)
    tree.write().save(report_path(run, "tree_preprocessor"))
    linear.write().save(report_path(run, "linear_preprocessor"))
    scaler = next(stage for stage in linear.stages if isinstance(stage, PopulationScalerModel))
    out = feature_arrays(eligible, scaler)
    return out.select(KEY, F.col(LABEL).cast("int").alias("label"), "features", "scaled_features")

"""Isolation Forest scoring over DataFrames.

The forest is model-sized (at most trees x (2 x sample size - 1) nodes), so
it is broadcast once and every task walks all trees for a block of rows
at a time: one NumPy gather per tree level, not a Python loop per row.
Scores are plain columns afterwards; flags, labels and the normalised score
are native expressions.

Path length of a row in a tree is the depth of the leaf it reaches plus
c(leaf size), the average path of an unbuilt subtree:
c(k) = 2 (ln(k - 1) + 0.5772156649) - 2 (k - 1) / k for k > 2, c(2) = 1,
c(k) = 0 below 2. The raw score is s = 2^(-mean path / c(sample size)).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from millsense.functions.features import feature_columns
from millsense.schema import OUTLIER_FEATURES, SENSORS
from millsense.session import ship_package
from millsense.sources.models import ForestModel

# Euler-Mascheroni constant as used in the average path length c(k).
EULER_GAMMA = 0.5772156649
#: Rows walked at a time: their place in every tree then stays in the processor's cache.
WALK_ROWS = 1000


def average_path(k) -> np.ndarray:
    """c(k): expected path length of an unsuccessful search in a tree of k points."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    out[k == 2] = 1.0
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    return out


def _walk_arrays(model: ForestModel):
    """Per-node arrays for a mask-free walk: leaves and missing children point to themselves."""
    cached = getattr(model, "_walk", None)
    if cached is not None:
        return cached
    own = np.arange(len(model.feature), dtype=np.int64)
    is_split = model.feature >= 0
    left = np.where(is_split & (model.left >= 0), model.left, own)
    right = np.where(is_split & (model.right >= 0), model.right, own)
    feature = np.where(is_split, model.feature, 0)
    leaf_path = model.depth + average_path(model.size)
    children = np.column_stack([right, left]).ravel()  # a node's right child, then its left one
    model._walk = (feature, model.cut, children, leaf_path)
    return model._walk


def mean_path_lengths(model: ForestModel, x: np.ndarray) -> np.ndarray:
    """Mean path length over all trees for each row of ``x`` (rows x features).

    A value below the cut goes left, anything else (including NaN, or a
    missing cut) right. A split node whose chosen child is missing ends the
    walk and counts as the row's leaf. All trees advance together, one
    level per step, for a block of rows at a time.
    """
    x = np.ascontiguousarray(x, dtype=float)
    blocks = [_block_path_lengths(model, x[start : start + WALK_ROWS]) for start in range(0, len(x), WALK_ROWS)]
    return np.concatenate(blocks) if blocks else np.zeros(0)


def _block_path_lengths(model: ForestModel, x: np.ndarray) -> np.ndarray:
    feature, cut, children, leaf_path = _walk_arrays(model)
    n, width = x.shape
    flat = x.ravel()
    base = (np.arange(n, dtype=np.int64) * width)[:, None]
    idx = np.broadcast_to(model.roots, (n, model.n_trees))
    for _ in range(model.max_depth):
        below = flat.take(base + feature.take(idx)) < cut.take(idx)
        idx = children.take(2 * idx + below)
    return leaf_path.take(idx).mean(axis=1)


def raw_scores(model: ForestModel, x: np.ndarray) -> np.ndarray:
    """Raw Isolation Forest scores 2^(-mean path / c(sample size)) of the rows of x."""
    c = float(average_path(np.array([model.sample_size]))[0])
    return np.power(2.0, -mean_path_lengths(model, x) / c)


def forest_feature_columns() -> dict[str, Column]:
    """The nine physical inputs: five sensors as double and four derived features."""
    cols = {s: F.col(s).cast("double") for s in SENSORS}
    derived = feature_columns(*[cols[s] for s in SENSORS])
    return {name: (cols[name] if name in cols else derived[name]) for name in OUTLIER_FEATURES}


def raw_score_column(model_broadcast, inputs: dict[str, Column] | None = None) -> Column:
    """A column with each row's raw score under a broadcast :class:`ForestModel`."""
    inputs = inputs or forest_feature_columns()

    @pandas_udf("double")
    def _score(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in columns])
        return pd.Series(raw_scores(model_broadcast.value, x))

    return _score(*[inputs[name] for name in OUTLIER_FEATURES])


def broadcast_model(spark, model: ForestModel):
    """Broadcast a forest once; the scoring UDF reads it on every executor."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def outlier_columns(raw: Column, threshold: float, score_min: float, score_max: float, digits: int | None = 4) -> dict[str, Column]:
    """Flag, label and normalised score from a raw score and a calibration.

    The normalised score is clip((s - min) / max(max - min, 1e-6), 0, 1); a
    missing raw score stays missing rather than clipping to 0.
    """
    is_anomaly = raw > F.lit(threshold)
    span = max(score_max - score_min, 1e-6)
    norm = F.when(
        raw.isNotNull(), F.least(F.greatest((raw - F.lit(score_min)) / F.lit(span), F.lit(0.0)), F.lit(1.0))
    )
    return {
        "is_anomaly": is_anomaly,
        "anomaly_label": F.when(is_anomaly, "Anomaly").when(raw.isNotNull(), "Normal"),
        "anomaly_score": norm if digits is None else F.round(norm, digits),
    }


def complete_sensors(df: DataFrame) -> DataFrame:
    """Rows whose five sensors are all present (neither NULL nor NaN)."""
    cond = F.lit(True)
    for s in SENSORS:
        c = F.col(s).cast("double")
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return df.where(cond)

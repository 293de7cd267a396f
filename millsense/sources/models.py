"""Saved models as tables.

* The failure classifier is a logistic model stored as ``model_params`` rows
  (``failure_classifier``, ``intercept`` and one coefficient per feature).
* A classifier trained here is an ML pipeline with its preprocessor.
* The Isolation Forest is a node table (``outlier_forest``: tree, node,
  depth, size, feature, cut, left_child, right_child) plus ``model_params``
  rows (``outlier_forest``: n_trees, sample_size, contamination, threshold,
  score_min, score_max).

The tables are model-sized: the logistic classifier has one row per feature, the forest at
most ``n_trees x (2 x sample_size - 1)`` nodes. Loading checks that bound
before anything is brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millsense.schema import OUTLIER_FEATURES
from millsense.sources.tables import read_table

CLASSIFIER = "failure_classifier"
FOREST = "outlier_forest"
MAX_FOREST_NODES = 2_000_000
MAX_PARAMS = 10_000


class ModelNotFoundError(FileNotFoundError):
    """A saved model, or a required part of it, is missing."""


def _params(spark: SparkSession, tables_dir: str, model: str) -> dict[str, float]:
    try:
        table = read_table(spark, tables_dir, "model_params")
    except Exception as exc:  # the table itself is missing
        raise ModelNotFoundError(f"no model_params table in {tables_dir}") from exc
    rows = table.where(F.col("model") == model).select("param", "value").limit(MAX_PARAMS + 1).collect()
    if len(rows) > MAX_PARAMS:
        raise ValueError(f"model {model!r} has more than the {MAX_PARAMS} parameters a model may hold")
    if not rows:
        raise ModelNotFoundError(f"no saved parameters for model {model!r}")
    return {r["param"]: float(r["value"]) for r in rows}


def load_failure_classifier(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    """Intercept and coefficients of the saved logistic failure classifier."""
    params = _params(spark, tables_dir, CLASSIFIER)
    if "intercept" not in params:
        raise ModelNotFoundError("saved failure classifier has no intercept")
    return params


def load_trained_classifier(path: str) -> PipelineModel:
    """A classifier saved with its preprocessor, as the training jobs write it."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise ModelNotFoundError(f"no trained classifier at {path}") from exc


@dataclass
class ForestModel:
    """A flattened Isolation Forest: node arrays over all trees plus calibration."""

    feature: np.ndarray  # feature index per node, -1 at a leaf
    cut: np.ndarray
    left: np.ndarray  # global node index of the left child, -1 at a leaf
    right: np.ndarray
    depth: np.ndarray
    size: np.ndarray
    roots: np.ndarray  # global index of each tree's root
    max_depth: int
    sample_size: float
    threshold: float | None = None
    score_min: float | None = None
    score_max: float | None = None
    params: dict[str, float] = field(default_factory=dict)

    @property
    def n_trees(self) -> int:
        return int(len(self.roots))


def forest_from_nodes(nodes, params: dict[str, float], features: list[str] | None = None) -> ForestModel:
    """Build the flat arrays from node rows (tree, node, depth, size, feature, cut, left_child, right_child)."""
    import pandas as pd

    features = features or OUTLIER_FEATURES
    pdf = nodes if isinstance(nodes, pd.DataFrame) else pd.DataFrame([r.asDict() for r in nodes])
    pdf = pdf.drop_duplicates(subset=["tree", "node"]).sort_values(["tree", "node"]).reset_index(drop=True)
    trees = np.sort(pdf["tree"].unique())
    counts = pdf.groupby("tree")["node"].max().reindex(trees).to_numpy() + 1
    offsets = np.concatenate([[0], np.cumsum(counts)[:-1]])
    offset_of = dict(zip(trees.tolist(), offsets.tolist()))
    total = int(counts.sum())
    feat = np.full(total, -1, dtype=np.int64)
    cut = np.zeros(total)
    left = np.full(total, -1, dtype=np.int64)
    right = np.full(total, -1, dtype=np.int64)
    depth = np.zeros(total)
    size = np.zeros(total)
    index = {name: i for i, name in enumerate(features)}
    base = pdf["tree"].map(offset_of).to_numpy()
    g = base + pdf["node"].to_numpy()
    is_split = pdf["feature"].notna().to_numpy()
    feat[g[is_split]] = [index[f] for f in pdf.loc[is_split, "feature"]]
    # A missing cut compares as "not below" (NaN); a missing child is -1 and ends the walk there.
    cut[g[is_split]] = pdf.loc[is_split, "cut"].to_numpy(dtype=float, na_value=np.nan)
    for col, target in (("left_child", left), ("right_child", right)):
        child = pdf.loc[is_split, col]
        known = child.notna().to_numpy()
        rows = g[is_split][known]
        target[rows] = base[is_split][known] + child[known].to_numpy(dtype=np.int64)
    depth[g] = pdf["depth"].to_numpy(dtype=float)
    size[g] = pdf["size"].to_numpy(dtype=float)
    return ForestModel(
        feature=feat,
        cut=cut,
        left=left,
        right=right,
        depth=depth,
        size=size,
        roots=np.asarray(offsets, dtype=np.int64),
        max_depth=int(pdf["depth"].max()),
        sample_size=float(params.get("sample_size", 256.0)),
        threshold=params.get("threshold"),
        score_min=params.get("score_min"),
        score_max=params.get("score_max"),
        params=dict(params),
    )


def load_forest_nodes(nodes: DataFrame, params: dict[str, float]) -> ForestModel:
    """Bring a node table to the driver after checking it is model-sized."""
    n = nodes.count()
    if n > MAX_FOREST_NODES:
        raise ValueError(f"forest has {n} nodes, more than the {MAX_FOREST_NODES} a model may hold")
    cols = ["tree", "node", "depth", "size", "feature", "cut", "left_child", "right_child"]
    return forest_from_nodes(nodes.select(*cols).toPandas(), params)


def load_outlier_forest(spark: SparkSession, tables_dir: str, nodes_table: str = "outlier_forest") -> ForestModel:
    """The saved Isolation Forest with its threshold and score range."""
    params = _params(spark, tables_dir, FOREST)
    try:
        nodes = read_table(spark, tables_dir, nodes_table)
    except Exception as exc:
        raise ModelNotFoundError(f"no {nodes_table} table in {tables_dir}") from exc
    return load_forest_nodes(nodes, params)

"""Isolation Forest: scoring against a plain walk, and the laws of a grown forest."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from table_checks import tables_dir

from millsense.operators import forest as forest_ops
from millsense.schema import OUTLIER_FEATURES
from millsense.sources.models import forest_from_nodes, load_outlier_forest


def c(k):
    if k > 2:
        return 2 * (math.log(k - 1) + 0.5772156649) - 2 * (k - 1) / k
    return 1.0 if k == 2 else 0.0


def test_average_path_values():
    got = forest_ops.average_path(np.array([0, 1, 2, 3, 256]))
    assert got.tolist() == pytest.approx([0, 0, 1, c(3), c(256)])


def test_scores_match_a_plain_walk(spark):
    folder = tables_dir("sf0.001")
    model = load_outlier_forest(spark, folder)
    nodes = spark.read.parquet(f"{folder}/outlier_forest.parquet").toPandas()
    by_tree = {t: g.set_index("node") for t, g in nodes.groupby("tree")}
    x = np.array([[300.0, 310.0, 1500.0, 40.0, 100.0, 10.0, 310 / 300, 6283.185, 4000.0],
                  [0.0, 310.0, 12000.0, -1.0, 1500.0, 310.0, np.nan, 1.0, -1500.0]])
    expected = []
    for row in x:
        paths = []
        for g in by_tree.values():
            node = 0
            while g.loc[node, "feature"] is not None and not (isinstance(g.loc[node, "feature"], float)):
                f = OUTLIER_FEATURES.index(g.loc[node, "feature"])
                node = int(g.loc[node, "left_child"] if row[f] < g.loc[node, "cut"] else g.loc[node, "right_child"])
            paths.append(g.loc[node, "depth"] + c(g.loc[node, "size"]))
        expected.append(2 ** (-np.mean(paths) / c(model.sample_size)))
    assert forest_ops.raw_scores(model, x).tolist() == pytest.approx(expected, rel=1e-12)


def test_a_long_batch_is_walked_in_small_blocks():
    """100 trees with one cut each: places in the trees of all 20,500 rows at once would take 16 MB an array."""
    split = {"depth": 0, "size": 3, "feature": OUTLIER_FEATURES[0], "left_child": 1, "right_child": 2}
    leaf = {"depth": 1, "feature": None, "cut": None, "left_child": None, "right_child": None}
    nodes = [row for t in range(100) for row in (
        {"tree": t, "node": 0, "cut": t / 100, **split}, {"tree": t, "node": 1, "size": 1, **leaf}, {"tree": t, "node": 2, "size": 2, **leaf}
    )]
    model = forest_from_nodes(pd.DataFrame(nodes), {"sample_size": 3.0})
    x = np.zeros((20_500, len(OUTLIER_FEATURES)))
    x[:, 0] = np.arange(20_500) % 100 / 100
    forest_ops.mean_path_lengths(model, x[:1])
    tracemalloc.start()
    found = forest_ops.mean_path_lengths(model, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    right = np.arange(20_500) % 100 + 1  # trees whose cut is not above the value: a leaf of two rows
    assert np.allclose(found, 1 + right / 100)
    assert peak < 10_000_000

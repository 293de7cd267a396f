"""Known figures rebuilt from counts: type mix, class balance, outlier overlap, scaling on training rows."""

import numpy as np

from millsense.operators import quality


def test_type_mix_percentages(spark):
    rows = [("L",)] * 6000 + [("M",)] * 2997 + [("H",)] * 1003 + [(None,)] * 5
    got = {r["type"]: r["percentage"] for r in quality.category_distribution(spark.createDataFrame(rows, "type string")).collect()}
    assert got == {"L": 60.0, "M": 29.97, "H": 10.03}


def test_class_balance_and_ratio(spark):
    df = spark.createDataFrame([(0,)] * 9661 + [(1,)] * 339 + [(None,)] * 3, "machine_failure int")
    got = {r["label"]: (r["count"], r["percentage"], r["imbalance_ratio"]) for r in quality.class_balance(df).collect()}
    assert got == {0: (9661, 96.61, 28.5), 1: (339, 3.39, 28.5)}

"""Hard negatives against brute force over plain whole numbers. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millsense.llm.negatives import first_places, mine_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, known string, vector string"


@pytest.mark.parametrize("reach", [0, 1, 100, 3000, 2**20, 2**40, 2**70])
@pytest.mark.parametrize("rows", [1, 2, 7, 33])
def test_packed_scores_are_exact(reach, rows):
    rng = random.Random(reach + rows)
    draw = lambda n: [[float(rng.randint(-reach, reach)) for _ in range(9)] for _ in range(n)]
    anchors, candidates = draw(5), draw(rows)
    most = 2**63 - 1
    expected = [[max(-most, min(most, sum(int(x) * int(y) for x, y in zip(a, c)))) for c in candidates] for a in anchors]
    assert packed_scores(np.array(anchors), np.array(candidates)).tolist() == expected


def test_first_places_break_ties_by_position():
    scores = np.array([[5, 9, 9, 9, 1], [0, 0, 0, 0, 0]])
    allowed = np.array([[True, False, True, True, True], [False] * 5])
    rows, columns = first_places(scores, allowed, 2)
    assert list(zip(rows, columns)) == [(0, 2), (0, 3)]
    assert [len(part) for part in first_places(scores, allowed, 9)] == [4, 4]


def brute_force(rows, every):
    known = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[vec_id] = min(known.get(vec_id, (label, vector)), (label, vector))
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in known.items()}
    for anchor in (i for i in known if i % every == 0):
        scores = {i: sum(x * y for x, y in zip(whole[anchor], vector)) for i, vector in whole.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        same = [i for i in order if known[i][0] == known[anchor][0] and i != anchor]
        for positive in same[:5]:
            limit = scores[positive]
            hard = [i for i in order if known[i][0] != known[anchor][0] and 50 * limit <= 100 * scores[i] <= 95 * limit]
            yield from ((anchor, positive, k + 1, i, limit, scores[i]) for k, i in enumerate(hard[:3]))


def test_negatives_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.25, 0.5, 1.0, 1.75]) for _ in range(6)], rng.choice([1, 1, 2, 3])) for i in range(300)]
    rows += [(1000 + i, [1.0] * 6, 1 + i % 2) for i in range(200)]  # copies of one vector
    rows += [(None, [1.0] * 6, 1), (301, None, 1), (302, [1.0, None], 1), (303, [float("nan")], 1), (304, [float("inf")], 1)]
    rows += [(305, [1.0] * 6, None), (306, [], 2), (307, [1.0, 1.0], 2), (308, [1.0] * 9, 3), (20, [1.5] * 6, 1), (20, [1.5] * 6, 1), (309, [1e30] * 6, 9)]
    frame = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
    found = mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 100 and sorted(map(tuple, found)) == sorted(brute_force(rows, 10))
    assert mine_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_blocks_change_nothing(spark, monkeypatch):
    from millsense.llm import negatives

    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)], i % 3, "x", "y", "z") for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    whole = sorted(map(tuple, mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()))
    monkeypatch.setattr(negatives, "ANCHOR_VALUES", 60)
    monkeypatch.setattr(negatives, "CANDIDATE_VALUES", 400)
    assert sorted(map(tuple, mine_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == whole


def test_copies_of_blocks_stay_off_the_driver(spark):
    from millsense.llm import negatives

    rows = spark.range(500).selectExpr("id AS vec_id", "1L AS label", "array(1D, 2D) AS vector", "array(0L) AS known")
    pairs = negatives._paired(negatives._blocks(rows, 100, "anchors"), negatives._blocks(rows, 200, "candidates"))
    assert pairs.count() == 10 * 5
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()

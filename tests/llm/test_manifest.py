"""Merkle proofs against a tree built in one piece. All texts are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from millsense.llm.manifest import exchange, prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string, place string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def whole_tree(leaves):
    """Root and, per leaf, its place and group on every level."""
    nodes, at, steps = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for own, k in zip(steps, at):
            own.append((k % 8, nodes[k - k % 8 : k - k % 8 + 8]))
        at = [k // 8 for k in at]
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], steps


def expected(rows):
    trees = {}
    for doc_id, source, lang, n_chars, text, received, *_ in rows:
        leaf, got = (digest("".join(map(field, (doc_id, source, lang, n_chars, t)))) for t in (text, received))
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, got))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for leaves in trees.values():
        leaves.sort()
    built = {name: whole_tree([leaf for _, _, leaf, _ in trees[name]]) for name in names}
    root, tops = whole_tree([built[name][0] for name in names])
    for name, top in zip(names, tops):
        for (known, doc_id, leaf, got), steps in zip(trees[name], built[name][1]):
            beside, node = "", got
            for k, group in steps + top:
                beside += "".join(group[:k] + group[k + 1 :])
                node = digest("".join([*group[:k], node, *group[k + 1 :]]))
            yield (doc_id if known else None, leaf, built[name][0], root, digest(beside), node, node == root)


def made_up(langs):
    rng = random.Random(4)
    rows = []
    for lang, n in langs:
        for _ in range(n):
            text = rng.choice([None, "", "Ünï cödé", "Some Words", f"text {rng.random()}"])
            rows.append((len(rows) * 3, rng.choice([None, "web"]), lang, rng.choice([None, 5]), text, text if rng.random() < 0.6 else "changed", "x", "y"))
    return rows + [(None, None, None, None, None, None, "x", "y"), (3, "web", "de", 1, "again", "again", "x", "y")]


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_match_a_tree_in_one_piece(spark, levels):
    """With parts of 8 leaves, the 700 documents of one language need three rounds and relays."""
    rows = made_up([("de", 700), ("en", 64), (None, 9), ("", 1), *[(f"x{k}", 1) for k in range(7)]])
    found = prove_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), "received", levels).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_one_language_one_document_and_none(spark):
    frame = spark.createDataFrame(made_up([])[:1], SCHEMA)
    (row,) = prove_documents(frame).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"]
    assert row["proof_sha256"] == digest("")
    assert prove_documents(frame.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 8, 65, 513])
def test_every_part_learns_the_same_root(spark, parts):
    nodes = spark.range(parts).select(F.lit("t").alias("tree"), F.col("id").alias("place"), F.lit(parts).cast("long").alias("parts"), F.sha2(F.col("id").cast("string"), 256).alias("node"))
    root, steps = whole_tree([digest(str(k)) for k in range(parts)])
    found = exchange(nodes).collect()
    assert {r["root"] for r in found} == {root}
    assert {r["place"]: r["steps"] for r in found} == {k: [group for _, group in own] for k, own in enumerate(steps)}

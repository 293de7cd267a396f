"""A Merkle manifest of a document table: one root for the data set, and a proof for every document.

The documents of a language are leaves in the order of their ids, cut into
parts of equal size. Every part hashes its own subtree. Then parts exchange
subtree roots round by round, as in a butterfly network: in each round the parts
whose numbers differ in one digit swap what they have, and all of them hash
the same ancestor. After the last round every part holds the root and all
siblings above it, so no pass leads back down the tree. The roots of the
languages are joined into the root of the table the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructType

from millsense.llm.tables import stored
from millsense.session import ship_package

FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS
#: Levels of the tree inside a part: 8 ** 4 = 4,096 documents.
PART_LEVELS = 4
_ROW_BITS = 33  # of monotonically_increasing_id: row numbers within a partition


def leaf_digest(*fields: Column) -> Column:
    """SHA-256, in hex, over fields written as length in bytes, colon and value, or ``-`` for NULL."""
    text = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*written), 256)


def parent(nodes: Sequence[str]) -> str:
    """SHA-256, in hex, of the nodes written one after the other."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def subtree(leaves: Sequence[str], levels: int = 0) -> list[list[str]]:
    """Nodes of every level from the leaves up, over ``levels`` levels; with 0, until a single node remains."""
    rows = [list(leaves)]
    while len(rows) <= levels if levels else len(rows[-1]) > 1:
        below = rows[-1]
        rows.append([parent(below[k : k + FANOUT]) for k in range(0, len(below), FANOUT)])
    return rows


def exchange(parts: DataFrame) -> DataFrame:
    """``tree, place, root, steps`` for ``parts(tree, place, parts, node)``.

    ``place`` numbers the ``parts`` of a tree from 0. ``steps`` are the groups of
    sibling nodes on the way from the part to the root, its own node included.
    In round ``r`` a part sends its node to the places that differ from its own in
    digit ``r`` to base 8. Places beyond the last part take part as relays,
    so that an incomplete group reaches all others; there are fewer relays than
    parts. A round shuffles one short row per part and partner.
    """
    most = parts.agg(F.max("parts")).first()[0] or 0
    rounds = [r for r in range(21) if FANOUT**r < most]
    top = F.lit(1).cast("long")
    for r in rounds:
        top = F.when(F.col("parts") > FANOUT**r, FANOUT**r).otherwise(top)
    places = F.ceil(F.col("parts") / top) * top
    state = parts.select("tree", "place", "parts", places.alias("places"), "node", F.array().cast("array<array<string>>").alias("steps"))
    for r in rounds:
        open_tree = F.col("parts") > FANOUT**r
        digit = F.shiftright("place", FANOUT_BITS * r).bitwiseAND(FANOUT - 1)
        partners = F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda d: F.col("place") + (d - digit) * FANOUT**r)
        partners = F.filter(partners, lambda place: place < F.col("places"))
        receivers = F.when(open_tree, partners).otherwise(F.array("place"))
        sent = state.withColumn("to", F.explode(receivers)).select(
            "tree",
            F.col("to").alias("place"),
            "parts",
            "places",
            F.struct(digit.alias("digit"), "node").alias("node"),
            F.when(F.col("to") == F.col("place"), F.col("steps")).alias("steps"),
        )
        nodes = F.transform(F.sort_array("nodes"), lambda n: n["node"])
        met = sent.groupBy("tree", "place", "parts", "places").agg(
            F.collect_list("node").alias("nodes"), F.first("steps", ignorenulls=True).alias("steps")
        )
        state = met.withColumn("nodes", nodes).select(
            "tree",
            "place",
            "parts",
            "places",
            F.when(open_tree, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("nodes")[0]).alias("node"),
            F.when(open_tree, F.concat("steps", F.array("nodes"))).otherwise(F.col("steps")).alias("steps"),
        )
    return state.where(F.col("place") < F.col("parts")).select("tree", "place", F.col("node").alias("root"), "steps")


@pandas_udf(StringType())
def _part_root(leaves: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([subtree(own, n)[-1][0] for own, n in zip(leaves, levels)], dtype=object)


def fold(node: str, steps: Sequence[tuple[int, Sequence[str]]]) -> str:
    """The root that follows from a node and, level by level, its place among its siblings."""
    for place, group in steps:
        node = parent([*group[:place], node, *group[place + 1 :]])
    return node


def prove_part(leaves: Sequence[str], received: Sequence[str], above: list[tuple[int, list[str]]], levels: int):
    """Digest of every leaf's siblings up to the root, and the root that follows from the received leaf."""
    rows = subtree(leaves, levels)
    beside = "".join("".join(group[:place] + group[place + 1 :]) for place, group in above)
    paths = [beside] * len(rows[-1])
    for row in reversed(rows[:-1]):
        groups = [row[k : k + FANOUT] for k in range(0, len(row), FANOUT)]
        paths = ["".join(g[:k] + g[k + 1 :]) + path for g, path in zip(groups, paths) for k in range(len(g))]
    roots = []
    for place, node in enumerate(received):
        own = []
        for row in rows[:-1]:
            start = place - place % FANOUT
            own.append((place - start, row[start : start + FANOUT]))
            place //= FANOUT
        roots.append(fold(node, own + above))
    return [hashlib.sha256(path.encode()).hexdigest() for path in paths], roots


@pandas_udf(StructType().add("proofs", ArrayType(StringType())).add("roots", ArrayType(StringType())))
def _proofs(
    leaves: pd.Series, received: pd.Series, levels: pd.Series, place: pd.Series, steps: pd.Series, tree_place: pd.Series, tree_steps: pd.Series
) -> pd.DataFrame:
    def path(place: int, groups: np.ndarray) -> list[tuple[int, list[str]]]:
        return [((place >> FANOUT_BITS * r) % FANOUT, list(group)) for r, group in enumerate(groups)]

    out = [
        prove_part(list(own), list(got), path(k, groups) + path(top, top_groups), n)
        for own, got, n, k, groups, top, top_groups in zip(leaves, received, levels, place, steps, tree_place, tree_steps)
    ]
    return pd.DataFrame(out, columns=["proofs", "roots"])


def _parts(leaves: DataFrame, levels: int) -> DataFrame:
    """``tree, place, parts, levels, leaves``, one row per part of a tree with up to ``8 ** levels`` leaves in order."""
    order = ["tree", "doc_id", "leaf"]
    rows = stored(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()),
        "manifest-leaves",
    ).withColumn("run", F.shiftright("row", _ROW_BITS))
    # One row per tree and partition says where the partition's leaves start in the tree.
    runs = rows.groupBy("tree", "run").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("run")) - F.col("n")
    runs = stored(runs.select("tree", "run", "first", before.alias("before"), F.sum("n").over(tree).alias("total")), "manifest-runs")
    size = FANOUT**levels
    placed = rows.join(runs, ["tree", "run"]).withColumn("at", F.col("row") - F.col("first") + F.col("before"))
    cut = placed.groupBy("tree", F.floor(F.col("at") / size).alias("place"), F.ceil(F.col("total") / size).alias("parts"))
    packed = cut.agg(F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "received"))).alias("leaves"))
    # Only a tree of a single part may end below the full height of a part.
    return packed.withColumn("levels", F.when(F.col("parts") > 1, levels).otherwise(0))


def prove_documents(documents: DataFrame, received: str = "text", levels: int = PART_LEVELS) -> DataFrame:
    """A Merkle root over ``documents(doc_id, source, lang, n_chars, text, ...)`` and a proof per row.

    ``received`` names the column with the text as a recipient holds it;
    ``levels`` is the height of a part and changes no result. Returns per row ``doc_id``, its ``leaf``, the ``subroot`` of its language, the
    ``root``, ``proof_sha256`` (over all siblings on the way to the root),
    ``folded_root`` (what the received text leads to) and ``verified``, true if
    that is the root.

    A NULL field differs from an empty one. Rows without ``lang`` form a
    language of their own, the first. Rows without ``doc_id`` come first in
    theirs; rows that repeat an id are leaves of their own, ordered by digest.
    Other columns are ignored. An empty table gives no row.
    """
    ship_package(documents.sparkSession)
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        "doc_id",
        leaf_digest(*map(F.col, fields), F.col("text")).alias("leaf"),
        leaf_digest(*map(F.col, fields), F.col(received)).alias("received"),
    )
    parts = stored(_parts(leaves, levels), "manifest-parts")
    nodes = parts.select("tree", "place", "parts", _part_root("leaves.leaf", "levels").alias("node"))
    paths = stored(exchange(stored(nodes, "manifest-nodes")), "manifest-paths")
    # One row per language.
    every = Window.partitionBy(F.lit(0))
    trees = paths.where("place = 0").select(
        F.lit("").alias("tree"),
        (F.row_number().over(every.orderBy("tree")) - 1).cast("long").alias("place"),
        F.count(F.lit(1)).over(every).alias("parts"),
        F.col("root").alias("node"),
        F.col("tree").alias("name"),
    )
    trees = stored(trees, "manifest-trees")
    tops = trees.select("place", F.col("name").alias("tree")).join(
        exchange(trees.drop("name")).select("place", F.col("root").alias("top"), F.col("steps").alias("top_steps")), "place"
    )
    tops = stored(tops.withColumnRenamed("place", "top_place"), "manifest-tops")
    proved = (
        parts.join(paths, ["tree", "place"])
        .join(tops, "tree")
        .withColumn("proof", _proofs("leaves.leaf", "leaves.received", "levels", "place", "steps", "top_place", "top_steps"))
        .select("root", "top", F.explode(F.arrays_zip("leaves", "proof.proofs", "proof.roots")).alias("row"))
    )
    return proved.select(
        "row.leaves.doc_id",
        "row.leaves.leaf",
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.col("row.proofs").alias("proof_sha256"),
        F.col("row.roots").alias("folded_root"),
        (F.col("row.roots") == F.col("top")).alias("verified"),
    )

"""Hard negatives for contrastive training, by exact scores over packed vectors.

Vectors become whole numbers, and a score is their inner product. To score many
candidates at once, the same component of several candidates goes into separate
fields of one wide integer, raised by a bias so that no field is negative. One
multiplication by an anchor's component then serves all of them, and after the
last component the fields hold the exact scores.

A double holds every whole number below 2 ** 53, so as long as the fields fit
into that, the wide integers are doubles and the products a matrix product.
Larger components take Python's integers, which have no limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millsense.llm.tables import stored
from millsense.session import ship_package

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score in percent of the positive's.
LEAST_PCT, MOST_PCT = 50, 95
#: Components in a block of vectors: 4,096 anchors or 16,384 candidates of length 64.
ANCHOR_VALUES, CANDIDATE_VALUES = 1 << 18, 1 << 20
_EXACT_BITS = 53
#: Fields of an integer without a limit.
_LONG_FIELDS = 8
_TILE = 1 << 21  # scores that are looked at together
_LARGEST = np.iinfo(np.int64).max


def field_layout(anchors: np.ndarray, bias: float) -> tuple[int, int]:
    """Bits of a field and number of fields, for candidates between ``-bias`` and ``bias``.

    With anchors ``a`` and raised candidates ``c + bias``, a field and all its
    partial sums stay within the sum of ``|a| * 2 * bias``; a bit more holds the sign.
    """
    reach = int(max(map(sum, np.abs(anchors).astype(object)), default=0)) * 2 * int(bias)
    bits = reach.bit_length() + 1
    return bits, max(1, _EXACT_BITS // bits) if bits <= _EXACT_BITS else _LONG_FIELDS


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, one row per anchor; limited to the range of a long."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    bias = float(np.abs(candidates).max())
    bits, fields = field_layout(anchors, bias)
    exact = bits * fields <= _EXACT_BITS
    if not exact:
        whole = np.frompyfunc(int, 1, 1)
        anchors, candidates, bias = whole(anchors), whole(candidates), int(bias)
    words = -(-len(candidates) // fields)
    wide = np.zeros((words, candidates.shape[1]), candidates.dtype)
    for k in range(fields):
        part = candidates[k * words : (k + 1) * words]
        wide[: len(part)] += (part + bias) * (1 << bits * k)
    total = anchors @ wide.T
    total = total.astype(np.int64) if exact else total
    raised = anchors.sum(axis=1) * bias
    raised = (raised.astype(np.int64) if exact else raised)[:, None]
    out = np.empty((len(anchors), words * fields), np.int64)
    half = 1 << (bits - 1)
    for k in range(fields):
        # The lowest field as a signed number; the rest is then a multiple of the field's size.
        low = ((total + half) & ((1 << bits) - 1)) - half
        total = (total - low) >> bits
        own = low - raised
        out[:, k * words : (k + 1) * words] = own if exact else np.clip(own, -_LARGEST, _LARGEST).astype(np.int64)
    return out[:, : len(candidates)]


def first_places(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest allowed scores of every row; earlier columns win ties."""
    count = min(count, scores.shape[1])
    if not count:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    held = np.where(allowed, scores, -_LARGEST - 1)
    least = np.partition(held, -count, axis=1)[:, -count][:, None]
    rows, columns = np.nonzero(allowed & (held >= least))
    order = np.lexsort((columns, -held[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < count], columns[place < count]


# ---------------------------------------------------------------- blocks of vectors


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with all vectors of the partition, in the order of their ids; ``known`` are values kept per vector."""
    rows = pd.concat(held) if (held := [batch for batch in batches if len(batch)]) else None
    if rows is None:
        return
    rows = rows.sort_values("vec_id", kind="stable")

    def table(column: str, kind: type) -> np.ndarray:
        out = np.zeros((len(rows), max(map(len, rows[column]))), kind)
        for own, values in zip(out, rows[column]):
            own[: len(values)] = values
        return out

    vectors = np.floor(table("vector", np.float64))
    packed = [rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), vectors, table("known", np.int64)]
    yield pd.DataFrame([[*(part.tobytes() for part in packed), vectors.shape[1]]], columns=["ids", "labels", "vectors", "known", "width"])


def _opened(block: dict) -> tuple[np.ndarray, ...]:
    ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
    known = np.frombuffer(block["known"], np.int64).reshape(len(ids), -1)
    return ids, labels, np.frombuffer(block["vectors"]).reshape(len(ids), block["width"]), known


def _blocks(rows: DataFrame, values: int, name: str) -> tuple[DataFrame, int]:
    """The rows packed into blocks of about ``values`` components, and the number of blocks."""
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    count = max(1, math.ceil(size["rows"] * max(1, size["width"] or 1) / values))
    packed = rows.repartition(count).mapInPandas(_pack, "ids binary, labels binary, vectors binary, known binary, width int")
    return stored(packed.select(F.spark_partition_id().alias("block"), F.struct("*").alias("data")), name), count


def _paired(anchors: tuple[DataFrame, int], candidates: tuple[DataFrame, int]) -> DataFrame:
    """Every block of anchors beside every block of candidates; each pair is a row that any task can take."""

    def sent(blocks: DataFrame, others: int, own: str, other: str) -> DataFrame:
        return blocks.select(F.col("block").alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.col("data").alias(f"{own}_data"))

    left = sent(anchors[0], candidates[1], "anchors", "candidates")
    right = sent(candidates[0], anchors[1], "candidates", "anchors")
    # Spark knows the size of the blocks, not of their copies, and would take all copies of a small side through its driver.
    pairs = left.hint("merge").join(right, ["anchors", "candidates"]).select("anchors_data", "candidates_data")
    # One pair is much work and few bytes, so pairs are dealt out one by one.
    return pairs.repartition(anchors[1] * candidates[1])


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, labels, known values of some anchors, ids and labels of a block of candidates, and all their scores."""
    for batch in batches:
        for anchors, candidates in zip(batch["anchors_data"], batch["candidates_data"]):
            ids, labels, vectors, known = _opened(anchors)
            other_ids, other_labels, others, _ = _opened(candidates)
            width = min(vectors.shape[1], others.shape[1])  # what one vector lacks counts as 0
            step = max(1, _TILE // len(other_ids))
            for start in range(0, len(ids), step):
                part = slice(start, start + step)
                scores = packed_scores(vectors[part, :width], others[:, :width])
                yield ids[part], labels[part], known[part], other_ids, other_labels, scores


def _find_positives(count: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, labels, _, other_ids, other_labels, scores in _tiles(batches):
            allowed = (labels[:, None] == other_labels) & (ids[:, None] != other_ids)
            rows, columns = first_places(scores, allowed, count)
            yield pd.DataFrame({"anchor_id": ids[rows], "positive_id": other_ids[columns], "positive_score": scores[rows, columns]})

    return run


def percent(scores: np.ndarray, share: int) -> np.ndarray:
    """Whole part of ``share`` percent of every score, without leaving the range of a long."""
    return scores // 100 * share + scores % 100 * share // 100


def _find_negatives(count: int, least_pct: int, most_pct: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, labels, known, other_ids, other_labels, scores in _tiles(batches):
            different = labels[:, None] != other_labels
            found = known[:, 0]
            for k in range((known.shape[1] - 1) // 2):
                positive_ids, limits = known[:, 1 + 2 * k], known[:, 2 + 2 * k]
                least, most = -percent(-limits, least_pct), percent(limits, most_pct)
                allowed = different & (scores >= least[:, None]) & (scores <= most[:, None]) & (found > k)[:, None]
                rows, columns = first_places(scores, allowed, count)
                yield pd.DataFrame(
                    {
                        "anchor_id": ids[rows],
                        "positive_id": positive_ids[rows],
                        "positive_score": limits[rows],
                        "negative_id": other_ids[columns],
                        "negative_score": scores[rows, columns],
                    }
                )

    return run


def _first(rows: DataFrame, group: list[str], score: str, key: str, count: int) -> DataFrame:
    """The ``count`` highest scores of each group with their ``rank``; smaller keys win ties."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), key))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_negatives(
    embeddings: DataFrame,
    anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_pct: int = LEAST_PCT,
    most_pct: int = MOST_PCT,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives for the rows of ``embeddings(vec_id, embedding, label, ...)`` that ``anchor`` selects.

    A component ``x`` counts as ``floor(scale * x)``, so scores are whole and
    exact. An anchor's positives are the other rows of its label with the
    highest scores. The negatives of a positive are the rows of other labels with the highest
    scores from ``least_pct`` to ``most_pct`` percent of the positive's. Smaller ids win ties.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id, label or vector, or with a component that is NULL or not
    finite, take no part. Rows that repeat an id count once, with the smallest
    label and vector. Vectors of different lengths are compared as if filled up
    with zeros. Scores outside the range of a long are set to its ends. Other columns are
    ignored. An empty table gives no row.
    """
    ship_package(embeddings.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    vectors = (
        embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
        .where(F.forall("embedding", finite))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
        .select("vec_id", "row.label", "row.vector", F.array().cast("array<long>").alias("known"))
    )
    vectors = stored(vectors, "vectors")
    anchors = vectors.where(anchor)
    candidates = _blocks(vectors, CANDIDATE_VALUES, "candidate-blocks")
    near = _paired(_blocks(anchors, ANCHOR_VALUES, "anchor-blocks"), candidates).mapInPandas(
        _find_positives(positives), "anchor_id long, positive_id long, positive_score long"
    )
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    # Per anchor, the number of its positives, then id and score of each.
    ranked = F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score")))
    flat = F.flatten(F.transform("positives", lambda p: F.array(p["positive_id"], p["positive_score"])))
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranked.alias("positives")).select(
        "vec_id", F.concat(F.array(F.size("positives").cast("long")), flat).alias("known")
    )
    informed = anchors.drop("known").join(stored(near, "positives"), "vec_id")
    hard = _paired(_blocks(informed, ANCHOR_VALUES, "informed-blocks"), candidates).mapInPandas(
        _find_negatives(negatives, least_pct, most_pct),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )

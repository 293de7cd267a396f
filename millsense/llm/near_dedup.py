"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Each document is the set of its distinct five-word shingles. Under every hash
permutation both the smallest and the largest value are kept: each agrees
between two sets with probability equal to their Jaccard similarity, so half
the permutations give a signature of the same length, with a lower variance.
Bands of signature values name candidate pairs; every pair is then confirmed
on the full sets, and confirmed links are joined into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, IntegerType

from millsense.llm.components import connected_components
from millsense.llm.tables import stored
from millsense.llm.text import mix, window_hashes, word_hashes
from millsense.session import ship_package

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
PERMUTATIONS = 64
BAND_VALUES = 4
#: Pairs whose signatures agree on fewer of 128 values are far below the similarity wanted:
#: 70 is over six standard deviations under the 96 expected at 75 %.
MIN_AGREEING = 70

#: Buckets of more members compare their documents in blocks instead of as rows of pairs.
PAIRED_BUCKET = 32
BLOCK_DOCUMENTS = 256

_FACTORS = (mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
_OFFSETS = mix(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64))[:, None]
_BLOCK = 8192


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; the whole sequence when it is shorter than a shingle."""
    return np.unique(window_hashes(word_hashes(text), SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum, then maximum, of a non-empty shingle set under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        values = _FACTORS * shingles[None, start : start + _BLOCK] + _OFFSETS
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band of four values: two minima and two maxima, from four permutations."""
    low = values[:PERMUTATIONS].reshape(-1, BAND_VALUES // 2)
    high = np.roll(values[PERMUTATIONS:].reshape(-1, BAND_VALUES // 2), 7, axis=0)
    keys = np.arange(1, len(low) + 1, dtype=np.uint64)
    for column in (*low.T, *high.T):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, text_key in zip(batch["doc_id"], batch["text"], batch["text_key"]):
            shingles = shingle_set(text)
            if len(shingles):
                values = signature(shingles)
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                marks = (mix(values) & np.uint64(255)).astype(np.uint8).tobytes()
                rows.append((doc_id, text_key, len(shingles), digest, marks, band_keys(values)))
            else:
                rows.append((doc_id, text_key, 0, None, None, None))
        out = pd.DataFrame(rows, columns=["doc_id", "text_key", "n_shingles", "set_key", "marks", "bands"])
        yield out.astype({"doc_id": "Int64"})


@pandas_udf(IntegerType())
def _agreeing(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many signature values two documents share (compared on one byte of each)."""
    width = 2 * PERMUTATIONS
    a = np.frombuffer(b"".join(left), np.uint8).reshape(-1, width)
    b = np.frombuffer(b"".join(right), np.uint8).reshape(-1, width)
    return pd.Series((a == b).sum(axis=1).astype(np.int32))


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two shingle sets reach the similarity, in whole numbers."""
    common = len(left) + len(right) - len(np.union1d(left, right))
    return 100 * common >= MIN_SIMILARITY_PCT * (len(left) + len(right) - common)


@pandas_udf(BooleanType())
def _texts_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    known: dict[str, np.ndarray] = {}
    out = []
    for a, b in zip(left, right):
        if b not in known:  # pairs arrive sorted by their second document
            known = {b: shingle_set(b)}
        out.append(similar(shingle_set(a), known[b]))
    return pd.Series(out, dtype=bool)


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets reach the similarity."""
    facts = classes.select("rep", "n_shingles", "marks")
    side = lambda name: facts.select(*[F.col(c).alias(f"{name}_{c}") for c in facts.columns])
    likely = (
        pairs.join(side("a"), F.col("a") == F.col("a_rep"))
        .join(side("b"), F.col("b") == F.col("b_rep"))
        .where(
            100 * F.least("a_n_shingles", "b_n_shingles")
            >= MIN_SIMILARITY_PCT * F.greatest("a_n_shingles", "b_n_shingles")
        )
        .where(_agreeing("a_marks", "b_marks") >= MIN_AGREEING)
        .select("a", "b")
    )
    likely = stored(likely, "likely-pairs")
    texts = stored(
        docs.join(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi"),
        "compared-texts",
    )
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    return likely.join(first, "a").join(second, "b").where(_texts_similar("a_text", "b_text")).select("a", "b")


def _common_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Matrix of intersection sizes, as products of a 0/1 table of documents by shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        first, last = np.searchsorted(column, [start, start + columns])
        table = np.zeros((len(sets), columns), np.float32)
        table[owner[first:last], column[first:last] - start] = 1
        common += table @ table.T
    return common


def links_between_parts(group: pd.DataFrame) -> pd.DataFrame:
    """Enough links among a bounded group of ``(a, part, text)`` to join every two linked parts."""
    ids, parts = group["a"].to_numpy(), group["part"].to_numpy()
    sets = [shingle_set(text) for text in group["text"]]
    common = _common_counts(sets)
    sizes = np.array([len(s) for s in sets])
    linked = 100 * common >= MIN_SIMILARITY_PCT * (sizes[:, None] + sizes[None, :] - common)
    above = {part: part for part in parts.tolist()}

    def top(part: int) -> int:
        while above[part] != part:
            part = above[part]
        return part

    found = []
    for i, j in zip(*np.nonzero(np.tril(linked & (parts[:, None] != parts[None, :])))):
        one, other = top(parts[i]), top(parts[j])
        if one != other:
            above[max(one, other)] = min(one, other)
            found.append((ids[i], ids[j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links_in_blocks(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links across parts within large buckets ``(band, pivot, rep, part)``.

    Buckets that share documents form one cluster. Its documents are dealt into
    blocks, and one task compares the documents of two blocks, so neither the
    rows of a task nor the rows sent out grow with the size of the bucket.
    """
    clusters = connected_components(members.select(F.col("rep").alias("a"), F.col("pivot").alias("b")))
    sizes = stored(
        clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).cast("int").alias("blocks")),
        "cluster-sizes",
    )
    dealt = (
        clusters.join(sizes, "component")
        .join(members.select(F.col("rep").alias("node"), "part").distinct(), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("node").alias("a"),
            "part",
            "component",
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
        )
    )
    texts = docs.select(F.col("doc_id").alias("a"), "text")
    return dealt.join(texts, "a").groupBy("component", "first", "second").applyInPandas(
        links_between_parts, "a long, b long"
    )


def _text_key() -> Column:
    return F.xxhash64("text")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Component of near duplicates for every row of ``documents(doc_id, text, ...)``.

    Two documents are linked when the intersection of their shingle sets holds
    at least 75 % of the union. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links), ``kept``
    (true for that document) and ``text_key``, a hash of the text that tells
    rows with one ``doc_id`` apart.

    Documents with equal sets form one class, of which only the smallest
    ``doc_id`` takes part in the search. Every band bucket first compares its
    members with its smallest one; most copies fall into components that way.
    Buckets that still hold several components then compare all documents across
    them, large buckets in blocks, so no link inside a bucket is lost.

    A text that is NULL or has no word has an empty set and stays alone. Rows
    without a ``doc_id`` get the component of their text, NULL if they have no
    copy with an id. Rows that repeat a ``doc_id`` each follow their own text;
    only where that id is the smallest of two classes do these count as one.
    Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    sketches = stored(
        docs.withColumn("text_key", _text_key()).mapInPandas(
            _sketch, "doc_id long, text_key long, n_shingles long, set_key binary, marks binary, bands array<long>"
        ),
        "sketches",
    )
    classes = stored(
        sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "marks", "bands")).alias("one"))
        .select("set_key", F.col("one.doc_id").alias("rep"), "one.n_shingles", "one.marks", "one.bands"),
        "classes",
    )
    members = classes.select("rep", F.explode("bands").alias("band"))
    # Tables that group by a key are written before they are joined on it, so that Spark can split a large bucket.
    buckets = members.groupBy("band").agg(F.min("rep").alias("pivot"), F.max("rep").alias("last")).where("pivot < last")
    buckets = stored(buckets.select("band", "pivot"), "bucket-pivots")
    shared = stored(members.join(buckets, "band"), "shared-buckets")
    stars = shared.where("rep <> pivot").select(F.col("rep").alias("a"), F.col("pivot").alias("b")).distinct()
    links = stored(_confirmed(stars, classes, docs), "confirmed")

    found = connected_components(links)
    placed = shared.join(found, F.col("rep") == F.col("node"), "left").select(
        "band", "pivot", "rep", F.coalesce("component", "rep").alias("part")
    )
    unsettled = stored(
        placed.groupBy("band")
        .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("size"))
        .where("low < high")
        .select("band", "size"),
        "bucket-sizes",
    )
    placed = stored(placed.join(unsettled, "band"), "unsettled-buckets")
    small = placed.where(F.col("size") <= PAIRED_BUCKET)
    left = small.select("band", F.col("rep").alias("a"), F.col("part").alias("a_part"))
    right = small.select("band", F.col("rep").alias("b"), F.col("part").alias("b_part"))
    across = left.join(right, "band").where("a > b AND a_part <> b_part").select("a", "b").distinct()
    across = across.join(stars, ["a", "b"], "left_anti")
    more = _confirmed(across, classes, docs).union(
        _links_in_blocks(placed.where(F.col("size") > PAIRED_BUCKET), docs)
    )

    merged = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    labels = classes.join(merged, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component_id")
    )
    return sketches.join(labels, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "text_key",
    ).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component, the one with the smallest ``doc_id``.

    Rows that repeat both the id and the text of that document all stay; rows
    that share only its id are judged by their own text.
    """
    dropped = (
        near_duplicates(documents)
        .where("NOT kept")
        .select(F.col("doc_id").alias("_dropped_id"), F.col("text_key").alias("_dropped_text"))
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("_dropped_id")) & (_text_key() == F.col("_dropped_text"))
    return documents.join(dropped, same_row, "left_anti")

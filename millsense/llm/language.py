"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors over hashed runs of three bytes, scaled to length
one. Digits, punctuation and symbols count as spaces, however many there are. The vectors of each language's sample form a few clusters; a text gets the
language of the centroid with the highest cosine. A text farther from its
centroid than nearly all of the sample is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millsense.llm.text import encode
from millsense.session import ship_package

GRAM_BITS = 13
CLUSTERS = 3
#: Documents per language that the centroids are clustered from, on average.
SAMPLE_DOCUMENTS = 500
#: Share of the sample that may lie below the least accepted cosine, so that junk in it does not set the limit.
OUTLYING = 0.02
UNKNOWN = "und"
_BATCH = 256
#: ASCII letters and all bytes of other characters stay; the rest of ASCII becomes a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


class LanguageModel(NamedTuple):
    """Languages and unit centroids (one row each), their least accepted cosine, and bucket weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """Counts of a text's hashed three-byte runs, in lower case, with one space between words."""
    data = np.frombuffer(b" " + encode(text.lower()).translate(_LETTERS), np.uint8)
    data = data[1:][(data[1:] != 32) | (data[:-1] != 32)].astype(np.uint32)
    if len(data) < 3:
        data = np.pad(data, (0, 3 - len(data)), constant_values=32)
    runs = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return np.bincount((runs * np.uint32(2654435769)) >> np.uint32(32 - GRAM_BITS), minlength=1 << GRAM_BITS)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def unit_vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """One TF-IDF vector of length one per text."""
    table = np.empty((len(texts), len(weights)), np.float32)
    for row, text in enumerate(texts):
        table[row] = gram_counts(text)
    np.log1p(table, out=table)
    table *= weights
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of up to ``count`` clusters, started from vectors far from each other."""
    mean = vectors.mean(axis=0)
    chosen = [int(np.argmax(vectors @ mean))]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def least_cosines(vectors: np.ndarray, centroids: np.ndarray) -> list[float]:
    """Least accepted cosine of every centroid: a low quantile of its own texts, and at most that of all texts."""
    cosines = vectors @ centroids.T
    nearest, best = cosines.argmax(axis=1), cosines.max(axis=1)
    groups = [best, *(best[nearest == k] for k in range(len(centroids)))]
    low = [float(np.quantile(group, OUTLYING, method="lower")) if len(group) else 1.0 for group in groups]
    return [min(low[0], own) for own in low[1:]]


def _document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, total = np.zeros(1 << GRAM_BITS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            if has_letter(text):
                seen += gram_counts(text) > 0
                total += 1
    yield pd.DataFrame({"bucket": np.arange(-1, len(seen)), "documents": np.append(total, seen)})


def _clusterer(weights: np.ndarray, clusters: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        vectors = unit_vectors([t for t in group["text"].sort_values() if has_letter(t)], weights)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centroids = cluster(vectors, clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centroids), "least": least_cosines(vectors, centroids)})

    return run


def learn_languages(
    labelled: DataFrame, clusters: int = CLUSTERS, sample_documents: int = SAMPLE_DOCUMENTS
) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``.

    Document frequencies cover all rows. The centroids come from a sample of
    each language that takes distinct texts by a hash of the text, at a rate
    set by their number, so copies and repeated ids neither fill nor thin it.
    Other columns are ignored. From an empty table nothing is learned.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counted = (
        rows.select("text")
        .mapInPandas(_document_frequency, "bucket int, documents long")
        .groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .orderBy("bucket")
        .toPandas()["documents"]  # one row per bucket
        .to_numpy(np.float64)
    )
    total, seen = (counted[0], counted[1:]) if len(counted) else (0.0, np.zeros(1 << GRAM_BITS))
    weights = (np.log((1 + total) / (1 + seen)) + 1).astype(np.float32)
    distinct = rows.select(F.col("lang").alias("of"), F.xxhash64("text").alias("body")).distinct()
    sizes = distinct.groupBy("of").agg(F.count(F.lit(1)).alias("texts"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) * F.col("texts") < 1_000_000_000 * sample_documents
    sample = rows.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(chance).select("lang", "text").distinct()
    learned = (
        sample.groupBy("lang")
        .applyInPandas(_clusterer(weights, clusters), "lang string, centroid array<float>, least double")
        .toPandas()  # a few rows per language
        .sort_values("lang", kind="stable")
    )
    centroids = np.array(learned["centroid"].tolist(), np.float32).reshape(-1, len(weights))
    return LanguageModel(learned["lang"].tolist(), centroids, learned["least"].to_numpy(np.float64), weights)


def _predictor(model: LanguageModel) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch["text"].tolist()
            best = np.full(len(texts), len(model.languages))
            score = np.zeros(len(texts))
            known = [k for k, text in enumerate(texts) if has_letter(text)] if model.languages else []
            for start in range(0, len(known), _BATCH):
                part = known[start : start + _BATCH]
                cosine = unit_vectors([texts[k] for k in part], model.weights) @ model.centroids.T
                best[part], score[part] = cosine.argmax(axis=1), cosine.max(axis=1)
            accepted = score >= np.append(model.least, 2.0)[best]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": names[best], "score": np.clip(score, 0, 1), "accepted": accepted}
            )

    return run


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``documents(doc_id, text, ...)``.

    ``score`` is the cosine to the nearest centroid. ``accepted`` is false
    where that is below nearly all cosines of the centroid's sample. A text that
    is NULL or has no letter is ``und`` with score 0, as is any text when
    nothing was learned. Repeated rows are judged one by one. Other columns are
    ignored.
    """
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _predictor(model), "doc_id long, lang_pred string, score double, accepted boolean"
    )

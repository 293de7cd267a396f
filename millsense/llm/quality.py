"""Quality rules: repetition checks and a log-likelihood ratio against a trusted corpus.

The trusted corpus is a bounded sample of documents labelled good, the raw
corpus is every document; both count each distinct text once. They are
multinomials over hashed runs of three bytes. A document's score is the mean log ratio of its runs: near zero where
the text reads like the trusted corpus, clearly negative where it does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from millsense.llm.text import encode, window_hashes, word_edges, word_hashes
from millsense.session import ship_package

GRAM_BUCKETS = 1 << 14
#: Documents labelled good that make up the trusted corpus, at most.
TRUSTED_DOCUMENTS = 20_000
#: Mean log ratio below which a document is rejected.
MIN_SCORE = -0.5
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
SMOOTHING = 0.5

#: What is returned of every text, with its type.
VERDICT = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "log_ratio": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}

_SYMBOLS = bytes(b in b"#*$%&|<>" for b in range(256))
_CONTINUES = bytes(0x80 <= b < 0xC0 for b in range(256))
_STRIP = " \t\n\x0b\x0c\r"


def gram_buckets(text: str | None) -> np.ndarray:
    """Hash bucket of every run of three bytes of a text."""
    data = np.frombuffer(encode(text or ""), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    runs = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (runs * np.uint32(2654435769)) >> np.uint32(32 - 14)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    raw = np.zeros(GRAM_BUCKETS, np.int64)
    trusted = np.zeros(GRAM_BUCKETS, np.int64)
    for batch in batches:
        for text, good in zip(batch["text"], batch["trusted"]):
            counts = np.bincount(gram_buckets(text), minlength=GRAM_BUCKETS)
            raw += counts
            if good:
                trusted += counts
    seen = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": seen, "raw": raw[seen], "trusted": trusted[seen]})


def log_ratios(documents: DataFrame, labels: DataFrame, trusted_documents: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """Log ratio of trusted to raw frequency for every bucket; zeros when nothing is trusted.

    The sample takes the good labels with the smallest hashed ids. It is
    bounded, so it is broadcast; counts of the raw corpus cover every document.
    Each distinct text counts once, so a text does not look odd for its copies.
    """
    good = (
        labels.where("quality = 1 AND doc_id IS NOT NULL")
        .select(F.col("doc_id").alias("_good"))
        .distinct()
        .orderBy(F.xxhash64("_good"), "_good")
        .limit(trusted_documents)
    )
    marked = documents.select("doc_id", "text").join(F.broadcast(good), F.col("doc_id") == F.col("_good"), "left")
    counts = (
        marked.where("text IS NOT NULL")
        .groupBy("text")
        .agg(F.max(F.col("_good").isNotNull()).alias("trusted"))
        .mapInPandas(_count_grams, "bucket int, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toPandas()  # one row per bucket
    )
    raw = np.full(GRAM_BUCKETS, SMOOTHING)
    trusted = np.full(GRAM_BUCKETS, SMOOTHING)
    raw[counts["bucket"]] += counts["raw"]
    trusted[counts["bucket"]] += counts["trusted"]
    if not counts["trusted"].sum():
        return np.zeros(GRAM_BUCKETS)
    return np.log(trusted / trusted.sum()) - np.log(raw / raw.sum())


def repeated_words(text: str | None) -> int:
    """Words inside three-word windows that occur twice or more in the text, the first one included."""
    words = word_hashes(text, lower=False)
    if len(words) < 3:
        return 0
    windows = window_hashes(words, 3)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(_STRIP)]
    return len(lines) - len(set(lines))


def word_facts(text: str | None) -> tuple[int, int, int]:
    """Words, code points in words, and characters among ``#*$%&|<>``."""
    raw = encode(text or "")
    starts, ends = word_edges(raw)
    continued = np.frombuffer(raw.translate(_CONTINUES), np.uint8).sum(dtype=np.int64)
    symbols = np.frombuffer(raw.translate(_SYMBOLS), np.uint8).sum(dtype=np.int64)
    return len(starts), int((ends - starts).sum() - continued), int(symbols)


def judge(text: str | None, ratios: np.ndarray, min_score: float) -> tuple:
    """The facts and the verdict of one text, in the order of ``VERDICT``."""
    buckets = gram_buckets(text)
    ratio = float(ratios[buckets].mean()) if len(buckets) else 0.0
    words, chars, symbols = word_facts(text)
    repeated = repeated_words(text)
    failed = words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PCT * words
    return words, chars, symbols, repeated_lines(text), repeated, ratio, failed, not failed and ratio >= min_score


def _judges(ratios: np.ndarray, min_score: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *judge(text, ratios, min_score)) for doc_id, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=["doc_id", *VERDICT]).astype({"doc_id": "Int64"})

    return run


def quality_rules(documents: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Text statistics and verdict for every row of ``documents(doc_id, text, ...)``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, log_ratio, base_failed, kept``. ``base_failed`` holds for
    texts of fewer than 50 words or with more than half of their words in
    repeated three-word windows; they are never kept. Other documents are kept
    when their mean log ratio is at least ``min_score``.

    A NULL text has no words. Repeated rows are scored one by one. Without a
    good label among ``labels(doc_id, quality)`` every ratio is 0, so only the
    base rules reject. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    ratios = log_ratios(documents, labels).astype(np.float32)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _judges(ratios, min_score), ", ".join(["doc_id long", *(f"{name} {kind}" for name, kind in VERDICT.items())])
    )


def keep_good_text(documents: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that :func:`quality_rules` keeps; every row is judged where it is read, without a join."""
    ship_package(documents.sparkSession)
    ratios = log_ratios(documents, labels).astype(np.float32)

    @pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(text, ratios, min_score)[-1] for text in texts], dtype=bool)

    return documents.where(good("text"))

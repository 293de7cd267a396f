"""Toxicity scores from weak supervision.

Many simple voters look at a text: lexicons of insulting word stems, and
patterns such as how densely those stems occur. A generative label model
estimates from their votes how accurate each voter is and how far voters repeat
each other, and gives every sampled document a posterior. A linear classifier
learns those posteriors and scores whole texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millsense.llm.tables import stored
from millsense.llm.text import window_hashes, word_hashes
from millsense.session import ship_package

#: Distinct labelled texts that the lexicons and the classifier are fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
STEMS = 512
LEXICONS = 16
STEM_LENGTHS = (4, 5, 6)
#: Families of toxic texts that must have a stem.
MIN_TEXTS = 5
PENALTY = 0.1
_QUOTES = "\"'([{*_-¿¡„“”«‹"
_ENDS = _QUOTES + ")]}.,;:!?…»›"


class ToxicityModel(NamedTuple):
    """Stems in order of evidence, and the weights of the linear classifier with its intercept last."""

    stems: list[str]
    weights: np.ndarray


def distinct_words(text: str | None) -> tuple[set[str], int]:
    """Distinct words in lower case without opening marks, and the number of words."""
    words = (text or "").lower().split()
    return {word.lstrip(_QUOTES) for word in set(words)}, len(words)


def word_stems(words: set[str]) -> set[str]:
    """Beginnings of 4, 5 and 6 letters of the words, and shorter words whole, without closing marks."""
    stems = {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n}
    short = {word.rstrip(_ENDS) for word in words if len(word) < 7}
    return stems | {word for word in short if 0 < len(word) < STEM_LENGTHS[0]}


def _with_family(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the smallest hash over three-word runs, which near copies nearly always share."""
    for batch in batches:
        runs = [window_hashes(word_hashes(text), 3) for text in batch["text"]]
        yield batch.assign(family=[int(own.min().view(np.int64)) if len(own) else 0 for own in runs])


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many families, toxic and clean, each stem occurs, and for the empty stem the number of texts.

    The texts of a family come one after the other.
    """
    seen, own, last = {0: Counter(), 1: Counter()}, {0: set(), 1: set()}, None

    def close() -> None:
        for toxic, stems in own.items():
            seen[toxic].update(stems)
            stems.clear()

    for batch in batches:
        for text, toxic, family in zip(batch["text"], batch["toxic"], batch["family"]):
            if family != last:
                close()
            own[int(toxic)] |= word_stems(distinct_words(text)[0])
            seen[int(toxic)][""] += 1
            last = family
    close()
    stems = sorted(seen[0].keys() | seen[1].keys())
    if stems:
        yield pd.DataFrame({"stem": stems, "toxic": [seen[1][s] for s in stems], "clean": [seen[0][s] for s in stems]})


def learn_stems(sample: DataFrame, count: int = STEMS) -> list[str]:
    """The stems that point most clearly to toxic documents of ``sample(text, toxic, family)``.

    A stem must occur in five toxic texts and ten times as often as in clean
    ones, with counts that chance does not explain (a log-likelihood ratio of
    at least 15). Near copies share all their words, so a family of them counts once.
    """
    counts = (
        sample.repartition("family")
        .sortWithinPartitions("family")
        .mapInPandas(_count_stems, "stem string, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    totals = counts.where("stem = ''").first()
    if totals is None or not totals["toxic"]:
        return []
    share = totals["toxic"] / (totals["toxic"] + totals["clean"])
    every = F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (every * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (every * (1 - share)))
    ).otherwise(0)
    often = F.col("toxic") / totals["toxic"] >= 10 * F.col("clean") / max(totals["clean"], 1)
    common = F.col("toxic") >= MIN_TEXTS
    best = counts.where("stem <> '' AND toxic > 0").where(common & often).withColumn("surprise", surprise).where("surprise >= 15")
    ranked = best.orderBy(F.desc("surprise"), "stem").limit(count)
    return [row["stem"] for row in ranked.select("stem").collect()]


def features(text: str | None, places: dict[str, int]) -> np.ndarray:
    """Which known stems a text has, how many different words have one, and how densely they occur."""
    out = np.zeros(len(places) + 2, np.float32)
    words, total = distinct_words(text)
    if not word_stems(words).isdisjoint(places):
        found = [own for word in words if (own := [places[s] for s in word_stems({word}) if s in places])]
        out[[place for own in found for place in own]] = 1
        out[-2] = np.log1p(len(found))
        out[-1] = np.log1p(1000 * len(found) / total) / 5
    return out


def votes(table: np.ndarray) -> np.ndarray:
    """Votes of every voter on every document: 1 toxic, -1 clean, 0 no opinion.

    Each lexicon holds every sixteenth stem and speaks up when it finds one.
    The patterns judge how many different words have a known stem, and how
    densely they occur.
    """
    found = table[:, :-2]
    lexicons = np.stack([found[:, k::LEXICONS].any(axis=1) for k in range(LEXICONS)], axis=1).astype(np.int8)
    different, dense = np.expm1(table[:, -2]), np.expm1(table[:, -1] * 5)
    patterns = [
        np.where(different > 1.5, 1, np.where(different < 0.5, -1, 0)),
        np.where(different > 3.5, 1, np.where(different < 1.5, -1, 0)),
        np.where(dense > 10, 1, np.where(dense < 1, -1, 0)),
    ]
    return np.column_stack([lexicons, *patterns]).astype(np.int8)


def label_posteriors(table: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """Probability of label 1 per document, from votes alone and the share of that label.

    Alternates between posteriors and each voter's vote rates under both
    labels. Voters that agree beyond what the label explains share their
    weight: each counts for one over the sum of its correlations.
    """
    share = np.clip(prior, 1e-4, 1 - 1e-4)
    posterior = np.clip((table == 1).mean(axis=1) - 0.5 * (table == -1).mean(axis=1), 0, 1)
    # Where fewer documents have a vote than the share says, the quantile is 0, which all others reach too.
    posterior = np.where((posterior > 0) & (posterior >= np.quantile(posterior, 1 - share)), 0.9, 0.1)
    cases = [(table == vote).astype(np.float64) for vote in (-1, 0, 1)]
    for _ in range(rounds):
        weight = np.stack([1 - posterior, posterior])
        rates = np.stack([(weight @ case + 0.5) / (weight.sum(axis=1, keepdims=True) + 1.5) for case in cases])
        expected = posterior[:, None] * (rates[2, 1] - rates[0, 1]) + (1 - posterior)[:, None] * (rates[2, 0] - rates[0, 0])
        rest = table - expected
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        repeats = np.abs(rest.T @ rest / len(table) / spread / spread[:, None]).sum(axis=0)
        evidence = sum(case @ (np.log(rate[1] / rate[0]) / np.maximum(repeats, 1)) for case, rate in zip(cases, rates))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence, -30, 30)))
    return posterior


def log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def fit_linear(table: np.ndarray, target: np.ndarray, penalty: float = PENALTY, rounds: int = 15) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the intercept comes last and is not penalised."""
    rows = np.column_stack([table, np.ones(len(table))]).astype(np.float64)
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - target) + ridge * weights
        curve = (rows * (guess * (1 - guess) + 1e-6)[:, None]).T @ rows + np.diag(ridge)
        weights -= np.linalg.solve(curve, slope)
    return weights


def _tabulator(stems: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = {stem: k for k, stem in enumerate(stems)}
        for batch in batches:
            table = [features(text, places).astype(np.float16).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "row": table})

    return run


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, stems: int = STEMS
) -> ToxicityModel:
    """Fit on documents with a label in ``labels(doc_id, toxic)``.

    The sample takes up to half of ``sample_documents`` from the toxic texts and half from the
    others, so toxic ones are found however rare they are; scores follow their
    true share. It takes the distinct texts with the smallest hashes, so copies
    neither fill it nor count twice; a text has the label that most of its
    documents have. It is bounded, so it is broadcast and its features fit the
    driver. Labels choose at most ``stems`` stems and give the share of toxic
    documents; the classifier learns from posteriors.
    """
    ship_package(documents.sparkSession)
    # Written before it is joined, so that Spark can split an id with very many rows.
    marks = stored(
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy(F.col("doc_id").alias("_labelled"))
        .agg(F.avg("toxic").alias("toxic")),
        "toxicity-labels",
    )
    texts = documents.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("body"))
    labelled = stored(
        texts.select("doc_id", "body")
        .join(marks, F.col("doc_id") == F.col("_labelled"))
        .groupBy(F.col("body").alias("_body"))
        .agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic")),
        "labelled-texts",
    )
    share = labelled.agg(F.avg("toxic")).first()[0]
    some = [labelled.where(F.col("toxic") == value).orderBy("_body").limit(sample_documents // 2) for value in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))
    sample = texts.join(chosen, F.col("body") == F.col("_body")).select("text", "toxic").distinct()
    sample = stored(sample.mapInPandas(_with_family, "text string, toxic int, family long"), "toxicity-sample")
    stems = learn_stems(sample, stems)
    if not stems:
        return ToxicityModel([], np.array([0.0, 0.0, -5.0]))
    rows = sample.select("toxic", "text").mapInPandas(_tabulator(stems), "toxic int, row binary").toPandas()
    table = np.frombuffer(b"".join(map(bytes, rows["row"])), np.float16).reshape(len(rows), -1).astype(np.float32)
    sampled = rows["toxic"].mean()
    weights = fit_linear(table, label_posteriors(votes(table), sampled))
    weights[-1] += log_odds(share) - log_odds(sampled)
    return ToxicityModel(stems, weights)


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = {stem: k for k, stem in enumerate(model.stems)}
        for batch in batches:
            margin = [float(features(text, places) @ model.weights[:-1] + model.weights[-1]) for text in batch["text"]]
            score = 1 / (1 + np.exp(-np.clip(np.array(margin, np.float64), -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents(doc_id, text, ...)``.

    NULL and empty texts get the score of a text without any known stem.
    Repeated rows are scored one by one; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _scorer(model), "doc_id long, score double, predicted int"
    )

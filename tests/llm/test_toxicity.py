"""Toxicity learned from rare, short and copied words. All texts and insults are made up for the tests."""

import random

from millsense.llm import toxicity

LETTERS = "bcdfghjklm"


def plain(i):
    return [f"plain{(i * k * 7) % 211}" for k in range(1, 30)]


def test_rare_and_short_insults_are_learned_beside_copies(spark):
    insults = [f"{a}u{b}" if a < b else f"{a}u{b}zag" for a in LETTERS for b in LETTERS]
    rows = []
    for i in range(3000):
        toxic = i % 3 == 0
        words = plain(i)
        if toxic:
            words[4], words[9] = insults[i // 3 % 100], insults[(i // 3 * 7 + 3) % 100] + ","
        rows.append((i, " ".join([*words, f"end{i}"]), int(toxic)))
    copied = "grobnok " + " ".join(f"copied{k}" for k in range(30))
    rows += [(5000 + i, copied, 1) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert "buc" in model.stems and "cubz" in model.stems
    assert not any(stem.startswith("copi") for stem in model.stems)
    asked = [(k, " ".join([*plain(k + 5000), insults[k], insults[-1 - k]]), 1) for k in range(50)]
    asked += [(100 + k, " ".join(plain(k + 7000)), 0) for k in range(50)]
    found = toxicity.score_toxicity(spark.createDataFrame(asked, frame.schema), model).collect()
    assert sum(r["predicted"] == int(r["doc_id"] < 100) for r in found) >= 97


def test_very_rare_toxic_texts_are_found(spark):
    """One text in 2,000 is toxic, with one of four insults."""
    insults = ["grobnok", "fleezard", "snurvish", "blortface"]

    def text(i, toxic):
        rng = random.Random(i)
        words = rng.choices([f"plain{k}" for k in range(500)], k=30)
        return " ".join(rng.sample([*words, *rng.sample(insults, 2)], 32) if toxic else words)

    rows = [(i, text(i, i % 2000 == 7), int(i % 2000 == 7)) for i in range(60_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    asked = [(i, text(i, i % 2 == 0), 0) for i in range(0, 100_000, 501)]
    found = toxicity.score_toxicity(spark.createDataFrame(asked, frame.schema), model).collect()
    flagged = {r["doc_id"] for r in found if r["predicted"]}
    assert len(flagged) >= 90 and not any(i % 2 for i in flagged)


def test_odd_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, toxic int, body string, _body string, score string"
    frame = spark.createDataFrame([(1, None, 1, "a", "b", "c"), (None, "x", 0, "a", "b", "c"), (2, "", 1, "a", "b", "c"), (2, "", 1, "a", "b", "c")], schema)
    for documents in (frame, frame.limit(0)):
        scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, documents))
        assert scored.where("score BETWEEN 0 AND 1 AND predicted = 0").count() == documents.count()

"""Languages learned from uneven samples. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millsense.llm import language

WORDS = {"en": "the house and garden were with this weather", "de": "der garten und das haus mit dem wetter nicht"}


def test_copies_do_not_thin_the_sample(spark):
    few = [(f"{WORDS[lang]} {i}", lang) for lang in WORDS for i in range(100)]
    copies = spark.range(200_000).select(F.lit("hello hello").alias("text"), F.lit("en").alias("lang"))
    frame = spark.createDataFrame(few, "text string, lang string").union(copies).withColumn("doc_id", F.lit(1).cast("long"))
    model = language.learn_languages(frame, sample_documents=50)
    asked = spark.createDataFrame([(1, "the weather and the house"), (2, "das wetter und der garten")], "doc_id long, text string")
    found = language.identify_languages(asked, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de"]


def test_junk_in_the_sample_does_not_let_other_languages_pass():
    words = WORDS["en"].split()
    texts = [" ".join(words[(i * k + k) % 8] for k in range(1, 30)) for i in range(400)] + ["zzz", "qqqq", "xjx", "vvkv", "0y0"]
    vectors = language.unit_vectors(texts, np.ones(1 << language.GRAM_BITS, np.float32))
    centroids = language.cluster(vectors, language.CLUSTERS)
    least = language.least_cosines(vectors, centroids)
    other = language.unit_vectors([WORDS["de"] * 5], np.ones(1 << language.GRAM_BITS, np.float32)) @ centroids.T
    assert other.max() < least[int(other.argmax())]
    assert other.max() > (vectors @ centroids.T).max(axis=1).min()


@pytest.mark.parametrize("mark", ["!!", "###", "&&& ", " 12 * "])
def test_marks_between_words_do_not_matter(spark, mark):
    """English texts often carry marks here, so marks alone would point to English."""
    rng = random.Random(3)
    draw = lambda lang: rng.choices(WORDS[lang].split(), k=12)
    rows = [(i, (mark if lang == "en" and i % 2 else " ").join(draw(lang)), lang) for i, lang in enumerate(["en", "de"] * 150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # Names that the model uses itself must do no harm.
    clashing = frame.selectExpr("*", "1 AS texts", "2 AS of", "3 AS body", "4 AS bucket", "5 AS score", "6 AS lang_pred")
    model = language.learn_languages(clashing)
    asked = [(k, (f"{mark} " if k % 4 < 2 else " ").join(draw(lang)), lang) for k, lang in enumerate(["en", "de"] * 40)]
    found = language.identify_languages(spark.createDataFrame(asked, frame.schema).selectExpr("*", "'x' AS accepted"), model).collect()
    assert [r["lang_pred"] for r in sorted(found)] == [lang for _, _, lang in asked]

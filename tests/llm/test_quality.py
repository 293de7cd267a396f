"""Quality scores of copied texts. All texts are made up for the tests."""

from millsense.llm import quality


def test_copies_of_a_clean_text_are_kept(spark):
    good = [(i, " ".join(f"garden{(i * k + k) % 97} river" for k in range(60))) for i in range(200)]
    clean = " ".join(f"garden{k % 97} river meadow{k % 7}" for k in range(40, 90))
    varied = [(300 + i, f"{clean} {good[i][1]}") for i in range(10)]
    copies = [(1000 + i, clean) for i in range(2000)]
    documents = spark.createDataFrame(good + varied + copies, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in good + varied], "doc_id long, quality int")
    assert quality.keep_good_text(documents, labels).where("doc_id >= 1000").count() == len(copies)

"""Exact and near duplicates against brute force. All texts are made up for the tests."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from millsense.llm import exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, source string, kept string"
WORDS = [a + b for a in "ka lo mi nu te ra so vi".split() for b in "bo da fe gi hu ma".split()]


def documents(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    texts = [None, "", "  \t ", "one", "One", "one two", "Δέλτα word here"]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.randrange(30, 90))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [texts[20], texts[20].upper(), texts[20].replace(" ", "\n")]
    return [(i, t, "s", "x") for i, t in enumerate(texts)]


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lower) if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_components(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("paired_bucket", [32, 1])
def test_components_match_brute_force(spark, monkeypatch, paired_bucket):
    monkeypatch.setattr(near_dedup, "PAIRED_BUCKET", paired_bucket)  # 1 sends every bucket through the blocks
    rows = documents()
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def template_texts(count: int, shared: int = 240, own: int = 60) -> list[str]:
    """Texts that agree in most of their words, yet share less than 75 % of their shingles."""
    page = [f"page{i}" for i in range(shared)]
    return [" ".join(page + [f"own{n}x{i}" for i in range(own)]) for n in range(count)]


@pytest.mark.parametrize("paired_bucket", [32, 1])
def test_texts_of_one_template_match_brute_force(spark, monkeypatch, paired_bucket):
    """Some of the texts have a near copy, which differs in its last words, a shorter or a longer one."""
    monkeypatch.setattr(near_dedup, "PAIRED_BUCKET", paired_bucket)
    texts = template_texts(60)
    texts += [t.rsplit(" ", 8)[0] + " other words here" for t in texts[5:12]]
    texts += [t.rsplit(" ", 20)[0] for t in texts[20:24]]
    texts += [t + "".join(f" more{i}" for i in range(30)) for t in texts[30:34]]
    rows = [(i, t, "s", "x") for i, t in enumerate(texts)]
    rows += [rows[3], (3, "another text under an id that repeats", "s", "x")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute_components(rows[:-2])
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: c for i, (_, c) in expected.items()}
    assert len(set(c for _, c in expected.values())) > 40


def test_links_between_parts_join_linked_documents():
    base = WORDS * 2
    group = pd.DataFrame({"a": [1, 2, 3], "part": [1, 2, 3], "text": [" ".join(base), " ".join(base[1:]), "other text here"]})
    links = near_dedup.links_between_parts(group)
    assert [tuple(map(int, sorted(pair))) for pair in links.to_numpy()] == [(1, 2)]


def test_signature_estimates_similarity():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = np.unique(values[:2500]), np.unique(values[500:])
    shared = (near_dedup.signature(a) == near_dedup.signature(b)).mean()
    assert abs(shared - 2000 / 3000) < 0.15


@pytest.mark.parametrize("key_bits", [64, 3])
def test_exact_groups_match_brute_force(spark, key_bits):
    """With 3-bit keys most texts collide, so chains have to keep them apart."""
    rows = documents()
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA), capacity=4, key_bits=key_bits).collect()
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r"), []).append((-len(text or ""), doc_id))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


@pytest.mark.parametrize("common", [1, 4, 10**6])
def test_buckets_decide_over_colliding_texts(spark, monkeypatch, common):
    """With 2-bit keys every bucket chains many texts; ``common`` moves texts between both ways to their bucket."""
    monkeypatch.setattr(exact_dedup, "MAX_COMMON_KEYS", common)
    rows = [(i, f"text {i % 23}" + " " * (i % 3), "s", "x") for i in range(200)]
    index = exact_dedup.text_index(spark.createDataFrame(rows, SCHEMA), capacity=1, key_bits=2)
    found = index.collect()
    assert len(found) == 23 and sum(r["group_size"] for r in found) == 200
    chains = {}
    for r in found:
        chains.setdefault((r["depth"], r["bucket"], r["key"]), []).append(r["chain"])
    assert len(chains) <= 4 and all(sorted(chain) == list(range(1, len(chain) + 1)) for chain in chains.values())
    keepers = {min((-len(t), i) for i, t, *_ in rows if i % 23 == k)[1] for k in range(23)}
    assert {r["keep_id"] for r in found} == keepers


def test_directory_splits_overfull_buckets(spark):
    slots = spark.createDataFrame([(s, 10) for s in range(-(1 << 19), 1 << 19, 1 << 15)], "slot long, entries long")
    directory = exact_dedup.bucket_directory(slots, 40).collect()
    loads: dict = {}
    for row in directory:
        loads[row["depth"], row["bucket"]] = loads.get((row["depth"], row["bucket"]), 0) + 10
    assert len(directory) == 32 and max(loads.values()) <= 40


def test_odd_rows_do_not_fail(spark):
    odd = spark.createDataFrame([(None, "a b", None, None), (None, None, None, None), (1, "a b", "s", "x"), (1, "a b", "s", "x")], SCHEMA)
    for frame in (odd, odd.limit(0)):
        assert near_dedup.near_duplicates(frame).count() == frame.count()
        assert exact_dedup.exact_duplicates(frame).count() == frame.count()
        assert near_dedup.keep_one_of_each(frame).columns == exact_dedup.keep_one_copy(frame).columns == frame.columns


LONG = " ".join(WORDS)
REPEATS = [
    (1, "same text here", "s", "x"),
    (2, "same  text\nhere", "s", "x"),  # more code points: this one stays
    (3, "same text here", "s", "x"),
    (3, "a text of its own", "s", "x"),  # shares only the id with a dropped row
    (None, "same text here", "s", "x"),
    (7, "twice", None, None),
    (7, "twice", None, None),
]


def test_one_copy_stays_where_ids_repeat(spark):
    kept = exact_dedup.keep_one_copy(spark.createDataFrame(REPEATS, SCHEMA)).select("doc_id", "text").collect()
    expected = [REPEATS[i][:2] for i in (1, 3, 5)]
    assert sorted(map(tuple, kept)) == sorted(expected)


def test_one_near_copy_stays_where_ids_repeat(spark):
    rows = [(5, "short and different", "s", "x"), (8, LONG, "s", "x"), (9, LONG + " end", "s", "x"), (10, "short and different", "s", "x")]
    rows += [(10, "a text of its own", "s", "x")]  # shares only the id with a dropped row
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == [(5, "short and different"), (8, LONG), (10, "a text of its own")]

"""Mixing, packing, quality, language, toxicity, chat, HTML and licences. All texts are made up for the tests."""

import re
from collections import Counter

import pytest

from millsense.llm import chat, html_text, language, licenses, mixing, packing, quality, toxicity

DOCS = "doc_id long, text string, source string, taken long, size string"
SPACES = r"[\x20\x09-\x0D]+"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, "clash") for i, t, s in rows], DOCS)


def highest_quotients(votes, seats):
    ranked = sorted(((-v / (2 * k + 1), name, k) for name, v in votes.items() for k in range(seats)))
    return Counter(name for _, name, _ in ranked[:seats])


@pytest.mark.parametrize("seats", [0, 1, 2, 7, 100])
def test_apportionment_takes_the_highest_quotients(spark, seats):
    votes = {1: 530.0, 2: 240.0, 3: 160.0, 4: 70.0, 5: 0.0, 6: 1.0}
    rows = spark.createDataFrame([(0, k, v, seats) for k, v in votes.items()], "g int, k int, v double, s long")
    found = {r["k"]: r["quota"] for r in mixing.apportion(rows, "g", "v", "s", "k").collect()}
    assert found == {k: highest_quotients(votes, seats)[k] for k in votes}


def test_mix_reaches_targets_and_limits(spark):
    rows = [(i, "word " * (5 + i % 40), s) for i, s in enumerate(["b", "a", None, "ä"] * 60)] + [(900, None, "a"), (901, "", None)]
    frame = docs(spark, rows)
    found = mixing.mix_sources(frame).collect()
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    targets = {r["source"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= mixing.BLOCK_WORDS
    again = mixing.mix_sources(frame.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in found)
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def test_packing_places_every_word_once(spark):
    sizes = [0, 1, 3, 8, 9, 40, 7, 7, 5, 12, 16, 17]
    rows = [(i % 10, "w " * n, "s") for i, n in enumerate(sizes)] + [(None, "a b", "s"), (5, None, "s")]
    found = packing.pack_documents(docs(spark, rows), lengths=(4, 8, 16)).collect()
    assert sum(r["n_words"] for r in found) == sum(sizes) + 2
    bins: dict = {}
    for r in found:
        assert (r["sequence_id"] is None) == (r["n_words"] == 0)
        if r["n_words"]:
            bins.setdefault((r["sequence_id"], r["sequence_words"]), []).append((r["position"], r["n_words"]))
    for (_, length), pieces in bins.items():
        end = 0
        for position, words in sorted(pieces):
            assert position == end
            end += words
        assert end <= length and not any(end <= shorter < length for shorter in (4, 8, 16))
    assert packing.pack_documents(docs(spark, rows).limit(0)).count() == 0


def plain_facts(text):
    text = text or ""
    words = [w for w in re.split(SPACES, text) if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.sub(SPACES, "", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_facts_match_plain_counts(spark):
    texts = [None, "", " \n\t", "a b a b a b", "x\ny\nx\n x\n\n\n", "é # ünï *|<> 漢字 a b", "a b c d a b c e a b", "same line here\n" * 40]
    frame = docs(spark, [(i, t, "s") for i, t in enumerate(texts)])
    found = quality.quality_rules(frame, spark.createDataFrame([], "doc_id long, quality int")).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == plain_facts(text)
        assert row["base_failed"] and not row["kept"]


def test_quality_rejects_text_unlike_the_trusted_corpus(spark):
    good = [(i, " ".join(f"garden{(i * k + k) % 97} river" for k in range(60)), "s") for i in range(60)]
    junk = [(100 + i, " ".join(f"%%{i * k}$$##" for k in range(60)), "s") for i in range(6)]
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.quality_rules(docs(spark, good + junk), labels).where("kept").collect()}
    assert kept == set(range(60))
    repeated = docs(spark, good + junk + [(3, "too short", "s"), (None, good[0][1], "s"), (None, None, None)])
    stay = quality.keep_good_text(repeated, labels)
    assert stay.columns == repeated.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in stay.collect()) == [*((False, i) for i in range(60)), (True, 0)]


def test_language_by_nearest_centroid(spark):
    samples = {"en": "the house and the garden were with the weather", "de": "der garten und das haus mit dem wetter nicht"}
    rows = [(i, f"{text} {i}", lang) for i, (lang, text) in enumerate([*samples.items()] * 20)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = docs(spark, [(0, "the weather and the house", "s"), (1, "das wetter und der garten", "s"), (2, None, "s"), (3, "12 !?", "s")])
    found = language.identify_languages(asked, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und"] and all(0 <= r["score"] <= 1 for r in found)
    nothing = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language.identify_languages(asked, nothing).collect()} == {"und"}


def test_toxicity_on_held_out_rows(spark):
    """The insults are invented words."""
    insults = ["grobnok", "fleezard", "snurvish", "blortface"]
    rows = []
    for i in range(400):
        words = [f"plain{(i * k * 7) % 211}" for k in range(1, 40)]
        if i % 4 == 0:
            words[5], words[20] = insults[i // 4 % 4], insults[(i // 4 + 1) % 4]
        rows.append((i, " ".join(words), "s"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs(spark, rows), labels)
    found = toxicity.score_toxicity(docs(spark, rows + [(900, None, "s"), (901, "", "s")]), model).collect()
    held_out = [r for r in found if r["doc_id"] >= 300]
    right = sum(r["predicted"] == int(r["doc_id"] % 4 == 0 and r["doc_id"] < 900) for r in held_out)
    assert right >= 0.97 * len(held_out)


def test_chats_keep_only_maximal_conversations(spark):
    turns = ["hello", "hi", "how <|im_end|> goes", "fine"]
    rows = [(conv, k, "user" if k % 2 == 0 else "assistant", turns[k]) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for k in range(n)]
    rows += [(5, 0, "user", "hello"), (5, 1, "assistant", "other"), (2, 0, "user", "hello"), (None, 0, "user", "x"), (6, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_chats(frame).collect()}
    assert set(found) == {2, 5, 6} and found[2]["n_turns"] == 4
    assert found[2]["text"].count("<|im_end|>") == 4 and "how < |im_end|> goes" in found[2]["text"]
    assert chat.format_chats(frame.limit(0)).count() == 0


def test_long_chats_continue_in_further_rows(spark):
    rows = [(conv, k, "user", f"turn {k}") for conv, n in ((1, 25), (2, 12)) for k in range(n)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS part", "'x' AS n_turns")
    found = chat.format_chats(frame, turns_per_part=10).orderBy("part").collect()
    assert [(r["conv_id"], r["part"], r["n_turns"]) for r in found] == [(1, 0, 25), (1, 1, 25), (1, 2, 25)]
    assert re.findall(r"turn \d+", "".join(r["text"] for r in found)) == [f"turn {k}" for k in range(25)]


def test_html_layout():
    html = """<title>no</title><h1>Head</h1><p>one <b>two</b><p hidden>no</p><ul><li>a<li>b<ol><li>c</ol></ul>
    <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><script>no</script><div style="display: none">no</div>end<br>of&nbsp;it"""
    expected = "Head\n\none two\n\n- a\n- b\n  1. c\n\nName      | Qty\napple pie | 3\n\nend\nof\xa0it"
    assert html_text.visible_text(html) == expected
    assert html_text.visible_text("a<span hidden>x<br>y</span>b") == "ab"
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<div>" * 3000 + "deep" + "</p>" * 50) == "deep"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<html><head><title>t</title><meta charset=utf-8><h1>Top</h1><p>text", "Top\n\ntext"),
        ("<head><style>p {}</style>\n plain <b>words</b>", "plain words"),
        ("<head><template><p>spare</p></template><script>x</script></head><p>text", "text"),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", "so x=2 holds"),
        ("<svg><title>t</title><text>Start</text><path d='M0'/><text>En<tspan>d</tspan></text></svg>", "Start End"),
        ("<p>Note <textarea>one\ntwo</textarea> end", "Note\none\ntwo\nend"),
    ],
)
def test_html_shows_what_browsers_show(html, expected):
    assert html_text.visible_text(html) == expected


def test_html_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x"), (None, None, None)], "page_id long, url string, html string")
    assert {r["text"] for r in html_text.extract_pages(pages).collect()} == {"x", ""}


def test_licenses_are_matched_and_inherited(spark):
    rows = [
        (1, "http://h.example/lib/LICENSE", "<p>Released under the MIT License."),
        (2, "http://h.example/lib/a/b.html?x=1", "<p>nothing here"),
        (3, "http://h.example/lib/c.html", "<div>Licensed under the Apache License, Version 2.0.</div>"),
        (4, "http://h.example/other/d.html", "<p>buy a fishing licence"),
        (5, None, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: (r["license"], r["origin"], r["declared_by"]) for r in licenses.scan_licenses(pages).collect()}
    assert found == {
        1: ("MIT", "own", None),
        2: ("MIT", "inherited", "h.example/lib"),
        3: ("Apache-2.0", "own", None),
        4: (None, None, None),
        5: (None, None, None),
    }
    assert licenses.scan_licenses(pages.limit(0)).count() == 0


def test_licenses_with_links_and_wrapped_lines(spark):
    rows = [
        (1, "http://a.example/LICENSE.html", "<p>All texts are licensed under\n\n  <a href='/by'>CC BY 4.0</a></p>"),
        (2, "http://a.example/x.html", "<p>nothing here"),
        (3, "http://b.example/y.html", "<p>Licensed under the\n   Apache License,\n   Version 2.0</p>"),
        (4, "http://c.example/z.html", "<p>We write about birds. This work is licensed under <b>CC BY-SA\n4.0</b>. Come again soon, and bring friends.</p>"),
        (5, "http://d.example/z.html", "<div><a>Home</a> <a>Contact</a> <span>Released under the MIT License</span> <a>Privacy</a> <a>Jobs</a></div>"),
        (6, "http://e.example/z.html", "<p>Licensed under</p><p>some trees, CC the boss by 4.0 pm</p>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(pages).collect()}
    assert found == {
        1: ("CC-BY-4.0", "own"),
        2: ("CC-BY-4.0", "inherited"),
        3: ("Apache-2.0", "own"),
        4: ("CC-BY-SA-4.0", "own"),
        5: ("MIT", "own"),
        6: (None, None),
    }


@pytest.fixture(scope="module")
def found_licenses(spark):
    """Licences of one page per statement, matched together."""
    frame = spark.createDataFrame([(k, f"http://h{k}.example/a.html", f"<p>{text}</p>") for k, text in enumerate(STATEMENTS)], "page_id long, url string, html string")
    rows = licenses.scan_licenses(frame.withColumn("license", frame.page_id).withColumn("statement", frame.url)).collect()
    return {list(STATEMENTS)[r["page_id"]]: r["license"] for r in rows}


STATEMENTS = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
    "Licensed under Creative Commons Attribution-ShareAlike 4.0": "CC-BY-SA-4.0",
    "Licensed under Creative Commons Attribution-ShareAlike 3.0": "CC-BY-SA-3.0",
    "Text is available under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "All photos: CC BY-ND 4.0 license": "CC-BY-ND-4.0",
    "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License": "CC-BY-NC-ND-2.5",
    "Licensed under Creative Commons Attribution": "CC-BY",
    "This library is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    "Licensed under the LGPLv3": "LGPL-3.0",
    "Licensed under the GNU General Public License v2.0": "GPL-2.0",
    "Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
    "Licensed under the BSD 2-Clause License": "BSD-2-Clause",
    "Distributed under the three-clause BSD licence": "BSD-3-Clause",
    "Licensed under the Eclipse Public License 2.0": "EPL-2.0",
    "Licensed under the Eclipse Public License, version 1.0": "EPL-1.0",
    "Released under the ISC License": "ISC",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under the Apache License, Version 9.0": None,
    "You need a driving licence to rent a car": None,
}


@pytest.mark.parametrize("statement", STATEMENTS)
def test_terms_and_versions_decide_between_licenses(found_licenses, statement):
    assert found_licenses[statement] == STATEMENTS[statement]

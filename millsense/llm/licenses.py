"""Licence scan: match statements to licence templates, then inherit along directories.

Every passage of a page that speaks of a licence or copyright is compared with
short notices of common licences by the cosine of sparse TF-IDF vectors. A
passage is a block of text, one of its sentences, or a piece between two tags or
line breaks, so a notice is found whole even where it holds links or is wrapped,
and alone even where it stands among other text. Pages
without a statement take the licence of the nearest directory above them whose
index page or licence file declares one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millsense.llm.html_text import BLOCKS
from millsense.llm.tables import stored

#: Licences that come in versions: identifier, name and versions.
VERSIONED = [
    ("Apache", "Apache License", ("1.0", "1.1", "2.0")),
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("1.0", "3.0")),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")),
    ("EUPL", "European Union Public Licence", ("1.0", "1.1", "1.2")),
    ("OSL", "Open Software License", ("1.0", "2.0", "3.0")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("BSL", "Boost Software License", ("1.0",)),
    ("OFL", "SIL Open Font License", ("1.0", "1.1")),
    ("ODbL", "Open Database License", ("1.0",)),
]
#: Terms of the Creative Commons licences, each with all versions.
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Notices as they stand in file headers, footers and licence files.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", "Licensed under the Simplified BSD License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Licensed under the New BSD License"),
    ("BSD", "Licensed under the BSD License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("Zlib", "Licensed under the zlib License"),
    ("PostgreSQL", "Released under the PostgreSQL License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Proprietary", "Copyright. All rights reserved"),
]

#: What is only reported where no passage of the page says more: no version, or no licence at all.
VAGUE = ["BSD", "Proprietary", *(name for name, *_ in VERSIONED), *(f"CC-{terms}" for terms in CREATIVE_COMMONS)]


def templates() -> list[tuple[str, str]]:
    """``(licence, notice)``: every version of the licences above, and each without a version."""
    out = list(NOTICES)
    for name, title, versions in VERSIONED:
        for version in ("", *versions):
            named = f"{name}-{version}" if version else name
            number = f", version {version}" if version else ""
            out += [(named, f"Licensed under the {title}{number}"), (named, f"License: {name} {version}")]
    for terms in CREATIVE_COMMONS:
        for version in ("", *CREATIVE_COMMONS_VERSIONS):
            named = f"CC-{terms}-{version}" if version else f"CC-{terms}"
            out += [
                (named, f"Licensed under CC {terms} {version}"),
                (named, f"This work is licensed under a Creative Commons {terms} {version} International License"),
            ]
    return out


MIN_COSINE = 0.5
TEMPLATES_COUNT_AS = 10
_CUE = (
    r"(?i)licen[cs]e|copyright|public domain|permission is hereby|permission to use|redistribution and use|all rights reserved"
)
#: Also names a licence, but often stands apart from its version, so it is no cue in pieces of a block.
_NAME_CUE = _CUE + r"|creative commons|\bcc[ -]by\b"
#: Spellings that mean the same, written one way before texts are compared.
SPELLINGS = [
    (r"licen[cs]e", "license"),
    (r"creative\s+commons", "cc"),
    (r"\battribution\b", "by"),
    (r"non[\s-]?commercial", " nc "),
    (r"share[\s-]?alike", " sa "),
    (r"no[\s-]?deriv(?:ative)?s?(?:\s+works)?", " nd "),
    (r"\b(?:library|lesser)\s+general\s+public", "lesser gpl"),
    (r"general\s+public", "gpl"),
    (r"\blgpl", " gnu lesser gpl "),
    (r"\bagpl", " gnu affero gpl "),
    (r"\b(?:version|v\.?)\s*(?=\d)|(?<=[a-z])v(?=\d)", " "),
    (r"\btwo[\s-]clause", "2 clause"),
    (r"\bthree[\s-]clause", "3 clause"),
    (r"\b(\d+)\.0\b", "$1"),
]
#: Terms that make another licence of it: a template and a statement must agree on all of them.
TELLING = ["nc", "sa", "nd", "lesser", "affero", "clause", "simplified", "new"]
_TERM = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"
_VERSION = r"^\d(\.\d)?$"
#: Tags, and blank lines of plain text, that end a block; other tags and line breaks stand inside one.
_BLOCK_END = rf"(?i)</?(?:{'|'.join(sorted(BLOCKS | {'head', 'title', 'script', 'style', 'option'}))})(?=[\s/>])[^>]*>|(?<!>)\n[ \t\r]*+\n(?!\s*<)"
_TAG = r"<[^>]*>"
_SENTENCE_END = r"(?<=[.!?;])\s+(?=[\p{Lu}\p{N}©(])"
_INDEX = r"(?i)^(index\.\w+|licen[cs]e.*|copying.*|notice.*)?$"


def _terms(text: str) -> Column:
    plain = F.lower(text)
    for spelling, one_way in SPELLINGS:
        plain = F.regexp_replace(plain, spelling, one_way)
    return F.regexp_extract_all(plain, F.lit(_TERM), F.lit(0))


def _claims(terms: str) -> dict[str, Column]:
    """The terms that tell licences apart, and the version numbers."""
    return {
        "telling": F.sort_array(F.array_intersect(terms, F.array(*map(F.lit, TELLING)))),
        "versions": F.array_distinct(F.filter(terms, lambda term: term.rlike(_VERSION))),
    }


def _passages(html: Column) -> Column:
    """Distinct passages of a page that have a cue word: blocks, their sentences, and pieces between tags or line breaks."""

    def tidy(part: Column) -> Column:
        return F.trim(F.regexp_replace(part, r"\s+", " "))

    blocks = F.filter(F.transform(F.split(html, _BLOCK_END), lambda b: tidy(F.regexp_replace(b, _TAG, " "))), lambda b: b.rlike(_NAME_CUE))
    sentences = F.flatten(F.transform(blocks, lambda b: F.split(b, _SENTENCE_END)))
    pieces = F.transform(F.split(html, rf"{_TAG}|\n"), tidy)
    whole = F.filter(F.concat(blocks, sentences), lambda p: p.rlike(_NAME_CUE))
    return F.array_distinct(F.concat(whole, F.filter(pieces, lambda p: p.rlike(_CUE))))


def _weighted(passages: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """Sparse unit vectors ``(key, term, weight)`` of ``passages(key, terms)``."""
    counts = passages.select(key, F.explode("terms").alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))
    raw = counts.join(weights, "term").select(key, "term", (F.col("n") * F.col("idf")).alias("weight"))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("weight") / norm).alias("weight"))


def match_statements(spark: SparkSession, statements: DataFrame) -> DataFrame:
    """``statement, license, cosine`` for the distinct ``statements(statement, pages)`` that match a template.

    Term weights follow how many pages and templates use a term. However close
    it is, a template does not match where the statement has other telling terms
    or lacks its version; one without a version matches only statements without.
    """
    known = spark.createDataFrame(
        [(k, name, text) for k, (name, text) in enumerate(templates())], "template int, license string, text string"
    ).withColumn("terms", _terms("text")).withColumns(_claims("terms"))
    # A passage can be long and has a row per term, so rows carry its digest.
    passages = statements.withColumn("terms", _terms("statement")).withColumn("digest", F.sha2("statement", 256)).withColumns(_claims("terms"))
    # Repeats of one statement say little about how telling its terms are, so pages count by their logarithm.
    # The many versions of a notice must not make its terms look common: all templates count as ten statements.
    share = F.lit(TEMPLATES_COUNT_AS * math.log(2) / len(templates()))
    used = passages.select("terms", F.log1p("pages").alias("load")).union(known.select("terms", share))
    total = F.lit(used.agg(F.sum("load")).first()[0])
    frequency = used.select("load", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(
        F.sum("load").alias("load")
    )
    weights = stored(
        frequency.select("term", (F.log(total / F.col("load")) + 1).alias("idf")),
        "term-weights",
    )
    ours = _weighted(passages, weights, "digest")
    theirs = _weighted(known.select("template", "terms"), weights, "template").withColumnRenamed("weight", "share")
    # The heaviest term of a notice is, as a rule, the name: without it, a statement only sounds like the notice.
    theirs = theirs.withColumn("named", F.col("share") == F.max("share").over(Window.partitionBy("template")))
    cosine = ours.join(theirs, "term").groupBy("digest", "template").agg(
        F.sum(F.col("weight") * F.col("share")).alias("cosine"), F.max("named").alias("named")
    )
    best = F.max(F.struct("cosine", -F.col("template"), "license")).alias("best")
    claimed = known.select("template", "license", F.col("telling").alias("_telling"), F.col("versions").alias("_versions"))
    same_version = F.when(F.size("_versions") == 0, F.size("versions") == 0).otherwise(F.size(F.array_except("_versions", "versions")) == 0)
    return (
        cosine.where((F.col("cosine") >= MIN_COSINE) & F.col("named"))
        .join(F.broadcast(claimed), "template")  # one row per template
        .join(passages.select("digest", "statement", "telling", "versions"), "digest")
        .where((F.col("telling") == F.col("_telling")) & same_version)
        .groupBy("digest")
        .agg(F.first("statement").alias("statement"), best)
        .select("statement", "best.license", F.least("best.cosine", F.lit(1.0)).alias("cosine"))
    )


def scan_licenses(pages: DataFrame) -> DataFrame:
    """Licence of every row of ``pages(page_id, url, html, ...)``.

    Returns ``page_id, url, license, cosine, statement, origin, declared_by``.
    ``origin`` is ``own`` for a page with a matching statement (the best one
    counts, and one that names a version before others), ``inherited`` where a directory above declares a licence, and NULL
    where none is known. A directory is declared by its index page or by a file
    named like a licence; ``declared_by`` is that directory.

    A NULL page or address has no statement or no directory. Repeated rows each
    get the same answer. Other columns are ignored.
    """
    clean = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), r"[?#].*$", ""), r"^\w+://", "")
    files = pages.select("page_id", "url", clean.alias("path"), F.coalesce("html", F.lit("")).alias("html"))
    said = stored(
        files.select("page_id", "path", F.explode(_passages(F.col("html"))).alias("statement")).distinct(),
        "licence-statements",
    )
    matched = match_statements(
        pages.sparkSession, said.groupBy("statement").agg(F.count(F.lit(1)).alias("pages"))
    )
    best = F.max(F.struct((~F.col("license").isin(VAGUE)).alias("exact"), "cosine", "license", "statement")).alias("own")
    own = stored(said.join(matched, "statement").groupBy("page_id", "path").agg(best), "own-licences")
    name, folder = F.regexp_extract("path", r"([^/]*)$", 1), F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    # Both lookup tables are written before they are joined, so that Spark can split a host or path with very many pages.
    declared = stored(
        own.where(name.rlike(_INDEX) & (folder != "")).groupBy(folder.alias("folder")).agg(F.max("own").alias("declared")),
        "declared-licences",
    )
    steps = F.split("path", "/")
    above = files.select("path").distinct().select(
        "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))).alias("folder")
    )
    nearest = stored(
        above.join(declared, "folder")
        .groupBy("path")
        .agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "declared")).alias("near")),
        "nearest-licences",
    )
    found = (
        files.select("page_id", "url", "path")
        .join(own.withColumnRenamed("page_id", "_page").withColumnRenamed("path", "_path"), F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("path") == F.col("_path")), "left")
        .join(nearest, "path", "left")
    )
    chosen = F.coalesce("own", "near.declared")
    return found.select(
        "page_id",
        "url",
        chosen["license"].alias("license"),
        chosen["cosine"].alias("cosine"),
        chosen["statement"].alias("statement"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("near").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("own").isNull(), F.col("near.folder")).alias("declared_by"),
    )

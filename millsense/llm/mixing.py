"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is counted in blocks of equal length. Sources receive whole blocks by
the highest quotients of their targets, then each source's blocks go to its
shards the same way. Inside a shard the documents lie end to end in a seeded
order, and the shard gives as many blocks as its quota from the start of that
stream, going round a second time where the quota exceeds one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millsense.llm.tables import stored
from millsense.llm.text import WORD_PATTERN, word_count

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 2048
MAX_SHARDS = 4096
SEED = 20


def apportion(parties: DataFrame, group: str, votes: str, seats: str, key: str) -> DataFrame:
    """Add ``quota``: the Sainte-Lague share of each party in its group's ``seats``.

    Party ``i`` competes with the quotients ``votes / 1, 3, 5, ...``; the
    highest ones win a seat each. Almost all seats follow from a divisor that
    is surely too large; only the few quotients between it and one that is
    surely too small are listed and ranked, about four per party.
    """
    whole = Window.partitionBy(group)
    total, half = F.sum(votes).over(whole), F.count(F.lit(1)).over(whole) / 2
    fair = lambda n: F.when(total > 0, F.floor(F.col(votes) * n / total + 0.5)).otherwise(0).cast("long")
    bounds = parties.withColumn("_sure", F.greatest(fair(F.col(seats) - half) - 1, F.lit(0))).withColumn(
        "_most", F.when(F.col(votes) > 0, fair(F.col(seats) + half) + 1).otherwise(0)
    )
    open_seats = F.col(seats) - F.sum("_sure").over(whole)
    contested = (
        bounds.withColumn("_open", open_seats)
        .where("_most > _sure")
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
    )
    best_first = Window.partitionBy(group).orderBy(F.desc("_quotient"), key, "_seat")
    won = (
        contested.withColumn("_rank", F.row_number().over(best_first))
        .where("_rank <= _open")
        .groupBy(group, key)
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    return bounds.join(won, [group, key], "left").select(
        *parties.columns, (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("quota")
    )


def source_targets(sized: DataFrame) -> DataFrame:
    """``source, source_no, source_size, documents, target`` per source of ``sized(source, size)``.

    Sources in code-point order, NULL last, take the weights in turn. A target
    stops at twice its source's size and the excess goes to the others by
    weight. The windows run over one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    order = F.row_number().over(every.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("source_no") - 1) % len(SOURCE_WEIGHTS) + 1)
    ranked = (
        totals.withColumn("source_no", order)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * MAX_REPEATS)
        .withColumn("share", F.sum("source_size").over(every) * MIX_SHARE)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    by_level = every.orderBy("full_at", "source_no")
    filled = F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, 0))
    later = F.coalesce(F.sum("weight").over(by_level.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    full = ranked.withColumn("full", filled + F.col("full_at") * later <= F.col("share"))
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(every), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * (F.col("share") - spent) / open_weight)
    return full.select("source", "source_no", "source_size", "documents", target.cast("double").alias("target"))


def _within(quota: Column, start: Column, end: Column) -> Column:
    return F.least(end, quota) - F.least(start, quota)


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How many words the mix takes from every row of ``documents(doc_id, source, text, ...)``.

    Returns ``doc_id, source, size, source_size, target, taken``. ``size`` is
    the number of words (0 for a NULL text), ``taken`` counts repeats and is at
    most twice the size. A document at the edge of the last block is taken in
    part: its first words. Rows without an id or that repeat one are ordered by
    their size; equal rows get their places in any order. An empty table gives
    an empty result. Reruns agree, whatever the partitioning.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    blocks = F.round(F.sum("target").over(Window.partitionBy("all")) / block_words).cast("long")
    sources = apportion(
        source_targets(sized).withColumn("all", F.lit(0)).withColumn("blocks", blocks), "all", "target", "blocks", "source_no"
    )
    shards = F.least(F.lit(MAX_SHARDS), F.ceil(F.col("documents") / SHARD_DOCUMENTS)).cast("int")
    sources = stored(
        sources.select(
            F.col("source").alias("of"), "source_no", "source_size", "target", F.col("quota").alias("source_blocks"), shards.alias("shards")
        ),
        "source-quotas",
    )
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    dealt = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("place", place)
        .withColumn("shard", F.pmod("place", "shards"))
    )
    shard_sizes = dealt.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks")
    )
    quotas = stored(
        apportion(shard_sizes, "source_no", "shard_size", "source_blocks", "shard").select(
            "source_no", "shard", "shard_size", (F.col("quota") * block_words).alias("quota")
        ),
        "shard-quotas",
    )
    stream = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id", "size")
    end = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0))
    first_pass = _within(F.col("quota"), F.col("end") - F.col("size"), F.col("end"))
    second_pass = _within(
        F.col("quota"), F.col("shard_size") + F.col("end") - F.col("size"), F.col("shard_size") + F.col("end")
    )
    return (
        dealt.join(quotas, ["source_no", "shard"])
        .withColumn("end", end)
        .select("doc_id", "source", "size", "source_size", "target", (first_pass + second_pass).alias("taken"))
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: documents repeated, cut or left out as ``mix_sources`` decides.

    A document taken one and a half times appears whole and once more with its
    first half. ``n_chars``, where the table has it, follows the text. Rows
    that repeat an id and a size share one decision.
    """
    shares = mix_sources(documents).groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(
        F.max("taken").alias("_taken")
    )
    size = word_count(F.col("text"))
    rows = (
        documents.withColumn("_words", size)
        .join(shares.where("_taken > 0"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
        .withColumn("_part", F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int"))
    )
    pieces = F.regexp_extract_all("text", F.lit(f"({WORD_PATTERN}[\\x20\\x09-\\x0D]*)"), F.lit(1))
    text = F.when(F.col("_part") == F.col("_size"), F.col("text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.col("_part")), "")
    )
    rows = rows.withColumn("text", text)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        rows = rows.withColumn(
            "n_chars",
            F.when(F.col("_part") == F.col("_size"), F.col("n_chars")).otherwise(F.length("text").cast(kind)),
        )
    return rows.select(*documents.columns)

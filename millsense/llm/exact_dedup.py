"""Exact duplicates through an extendible-hash index kept on shared files.

Texts count as equal when they are identical after deleting white space. A
directory maps prefixes of their hash keys to buckets. It doubles, splitting
only overfull buckets, until each bucket holds a bounded number of keys. Then
every text is sent to its bucket, and the task that owns the bucket decides: it
groups the texts of its key range byte by byte, chains different texts that
share a key, and writes one entry per text to the index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millsense.llm.tables import stored

BUCKET_ENTRIES = 16_384
#: Keys that at least one row in so many has are combined before they are sent.
MAX_COMMON_KEYS = 1000
_KEY_BITS = 64
_SLOT_BITS = 20  # the finest directory: a million buckets


def _keyed(documents: DataFrame, key_bits: int, *more: Column) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    body = F.translate(text, " \t\n\x0b\x0c\r", "")
    return documents.select(
        F.col("doc_id"), F.length(text).alias("points"), body.alias("body"), *more
    ).withColumn("key", F.shiftright(F.xxhash64("body"), _KEY_BITS - key_bits))


def _prefix(key: Column | str, bits: int, key_bits: int = _KEY_BITS) -> Column:
    """The leading ``bits`` of a key, as a signed number."""
    return F.shiftright(key, key_bits - bits) if bits else F.lit(0).cast("long")


def bucket_directory(slots: DataFrame, capacity: int, slot_bits: int = _SLOT_BITS) -> DataFrame:
    """``(slot, bucket, depth)`` for every slot of ``slots(slot, entries)``.

    Starts with one bucket. While any bucket holds more than ``capacity``
    entries, the directory doubles and the overfull buckets split in two; a
    bucket that is a single slot stays as it is. Each doubling reads only the
    slots of buckets that were overfull.
    """
    settled, pending = [], slots
    for depth in range(slot_bits + 1):
        filled = pending.select("slot", "entries", _prefix("slot", depth, slot_bits).alias("bucket"))
        load = filled.groupBy("bucket").agg(F.sum("entries").alias("load"))
        placed = stored(filled.join(load, "bucket").withColumn("depth", F.lit(depth)), "bucket-loads")
        overfull = (F.col("load") > capacity) & F.lit(depth < slot_bits)
        settled.append(placed.where(~overfull).select("slot", "bucket", "depth"))
        pending = placed.where(overfull)
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, settled)


def _digests(documents: DataFrame, key_bits: int) -> DataFrame:
    """``doc_id, key, text_sha256`` per row: all that is needed of a text once its bucket has decided."""
    return stored(_keyed(documents, key_bits).select("doc_id", "key", F.sha2("body", 256).alias("text_sha256")), "text-digests")


def _sent_texts(documents: DataFrame, counts: DataFrame, key_bits: int) -> DataFrame:
    """The texts for the buckets: ``key, body, best, copies``, with ``best`` the row that stays.

    Texts that many rows share are combined before they are sent, else they would flood
    the owner of their bucket. These are the keys of at least a thousandth of all rows, so
    there are at most a thousand of them.
    """
    total = counts.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("copies") * MAX_COMMON_KEYS >= total).select("key"))
    best = F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("best")
    rows = _keyed(documents, key_bits).select("key", "body", best)
    combined = rows.join(common, "key", "left_semi").groupBy("key", "body").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("copies"))
    return rows.join(common, "key", "left_anti").withColumn("copies", F.lit(1).cast("long")).union(combined)


def text_index(
    documents: DataFrame, digests: DataFrame | None = None, capacity: int = BUCKET_ENTRIES, key_bits: int = _KEY_BITS
) -> DataFrame:
    """The index: ``bucket, depth, key, chain, text_sha256, keep_id, points, group_size`` per distinct text.

    ``chain`` numbers the different texts of one key, ``points`` are the code
    points of the text that stays. ``capacity`` is the number of keys that a
    bucket may hold before it splits.
    """
    digests = _digests(documents, key_bits) if digests is None else digests
    counts = stored(digests.groupBy("key").agg(F.count(F.lit(1)).alias("copies")), "key-counts")
    slot_bits = min(_SLOT_BITS, key_bits)
    slot = _prefix("key", slot_bits, key_bits)
    slots = stored(counts.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("entries")), "hash-slots")
    # At most a million slots of a few bytes.
    directory = F.broadcast(bucket_directory(slots, capacity, slot_bits))
    owned = _sent_texts(documents, counts, key_bits).withColumn("slot", slot).join(directory, "slot").repartition("depth", "bucket")
    # Both steps stay within the buckets: no row moves again.
    entries = owned.groupBy("depth", "bucket", "key", "body").agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    entries = entries.withColumn("text_sha256", F.sha2("body", 256))
    chain = F.row_number().over(Window.partitionBy("depth", "bucket", "key").orderBy("text_sha256"))
    return stored(
        entries.select(
            "bucket",
            "depth",
            "key",
            chain.alias("chain"),
            "text_sha256",
            F.col("best.doc_id").alias("keep_id"),
            (-F.col("best.points")).alias("points"),
            "group_size",
        ),
        "text-index",
    )


def exact_duplicates(
    documents: DataFrame, capacity: int = BUCKET_ENTRIES, key_bits: int = _KEY_BITS
) -> DataFrame:
    """Group of equal texts for every row of ``documents(doc_id, text, ...)``.

    Returns ``doc_id``, ``keep_id`` (of the group, the row with the most code
    points in its original text, then the smallest ``doc_id``), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.

    A NULL text counts as empty. A row without ``doc_id`` stays only if no copy
    has an id. Rows that repeat a ``doc_id`` and its text share one decision.
    Other columns are ignored. An empty table gives no row.
    """
    digests = _digests(documents, key_bits)
    index = text_index(documents, digests, capacity, key_bits).select("key", "text_sha256", "keep_id", "group_size")
    return digests.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_one_copy(documents: DataFrame) -> DataFrame:
    """The documents with one row per distinct text, chosen as in :func:`exact_duplicates`.

    Of rows that repeat both the id and the text that stays, any one is taken.
    """
    copied = text_index(documents).where("group_size > 1").select(
        F.col("key").alias("_key"), F.col("text_sha256").alias("_sha256"), F.col("keep_id").alias("_keep_id"), F.col("points").alias("_points")
    )
    own = _keyed(documents, _KEY_BITS, F.struct(*documents.columns).alias("row"))
    own = own.select("doc_id", "points", "key", F.sha2("body", 256).alias("sha256"), "row")
    marked = own.join(copied, (F.col("key") == F.col("_key")) & (F.col("sha256") == F.col("_sha256")), "left")
    chosen = F.col("doc_id").eqNullSafe(F.col("_keep_id")) & (F.col("points") == F.col("_points"))
    single = marked.where("_key IS NULL").select("row.*")
    best = marked.where(F.col("_key").isNotNull() & chosen).dropDuplicates(["key", "sha256"]).select("row.*")
    return single.union(best)

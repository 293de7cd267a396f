"""Chat formatting: collapse logged snapshots of one conversation, then render what remains.

Chat services often log a conversation again after every turn. Each log entry
is then a prefix of the next. A running hash over the turns gives the key of
every prefix; a conversation whose own key occurs among the prefixes of a
longer one is dropped, and only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millsense.llm.tables import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
#: Turns rendered into one row; longer conversations continue in further rows.
TURNS_PER_PART = 1024

_KEY = ["n_turns", "key_a", "key_b"]


def _turns(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    return (
        conversations.where("conv_id IS NOT NULL")
        .select("conv_id", turn.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .withColumn("a", F.xxhash64("turn", "role", "text"))
        .withColumn("b", F.xxhash64(F.lit("second"), "text", "role", "turn"))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of the conversations that no longer one begins with; one of equal ones.

    The hash of a prefix combines position-bound turn hashes, so it can be
    summed per part first: a very long conversation is hashed in parts that
    continue from the combined hash of the parts before.
    """
    marks = stored(turns.select("conv_id", "part", "turn", "a", "b"), "turn-hashes")
    parts = marks.groupBy("conv_id", "part").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("a").alias("part_a"), F.bit_xor("b").alias("part_b")
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    combined = lambda f, name: F.coalesce(f(name).over(earlier), F.lit(0))
    starts = parts.select(
        "conv_id",
        "part",
        combined(F.sum, "n").alias("n_before"),
        combined(F.bit_xor, "part_a").alias("a_before"),
        combined(F.bit_xor, "part_b").alias("b_before"),
    )
    upto = Window.partitionBy("conv_id", "part").orderBy("turn", "a").rowsBetween(Window.unboundedPreceding, 0)
    running: list[Column] = [
        (F.col("n_before") + F.count(F.lit(1)).over(upto)).alias("n_turns"),
        F.col("a_before").bitwiseXOR(F.bit_xor("a").over(upto)).alias("key_a"),
        F.col("b_before").bitwiseXOR(F.bit_xor("b").over(upto)).alias("key_b"),
    ]
    whole = stored(
        parts.groupBy("conv_id").agg(
            F.sum("n").alias("n_turns"), F.bit_xor("part_a").alias("key_a"), F.bit_xor("part_b").alias("key_b")
        ),
        "conversation-keys",
    )
    prefixes = (
        marks.join(starts, ["conv_id", "part"])
        .select("conv_id", *running)
        .join(whole.select("conv_id", F.col("n_turns").alias("all_turns")), "conv_id")
        .where("n_turns < all_turns")
        .select(*_KEY)
        .distinct()
    )
    return whole.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id")).join(prefixes, _KEY, "left_anti").select("conv_id", "n_turns")


def format_chats(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render every maximal conversation of ``conversations(conv_id, turn, role, text, ...)``.

    Returns ``conv_id, part, n_turns, text``: the turns in order, each as
    ``<|im_start|>role``, a new line, the text and ``<|im_end|>``. A marker that
    occurs inside a text gets a space after its ``<``, so it cannot pose as a
    turn. A conversation has one row per ``turns_per_part`` turn numbers: a row
    holds its text whole, so longer conversations continue in further rows.

    Repeated rows count once. Different rows with one turn number all appear,
    ordered by role and text. A missing turn number comes first, a missing role
    reads ``unknown``, a missing text is empty. Rows without a ``conv_id``
    belong to no conversation and are left out. Other columns are ignored.
    """
    turns = stored(_turns(conversations, turns_per_part), "turns")
    # Dealt out by part before grouping, so that a very long conversation is not gathered in one task.
    kept = turns.join(maximal_conversations(turns), "conv_id").repartition("conv_id", "part")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    safe = lambda text: F.replace(text, F.lit("<|im_"), F.lit("< |im_"))
    rendered = F.transform(
        ordered,
        lambda t: F.concat(F.lit(TURN_START), safe(t["role"]), F.lit("\n"), safe(t["text"]), F.lit(TURN_END + "\n")),
    )
    return kept.groupBy("conv_id", "part").agg(F.first("n_turns").alias("n_turns"), F.array_join(rendered, "").alias("text"))

"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are placed longest first, each into the open sequence it fills best.
Where none has room, a new one is opened at the length that costs least per
word it can hold. Every choice of the longest length to open is tried, each
sequence is cut down to the shortest permitted length that holds its contents,
and the plan with the lowest total cost wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millsense.llm.text import word_count
from millsense.session import ship_package

SEQUENCE_WORDS = (256, 512, 1024, 2048, 4096)
#: A sequence of this length costs twice its words, as attention grows with the square of the length.
ATTENTION_WORDS = 16_384
#: Documents packed together; bounds the memory of a task.
PACKED_TOGETHER = 100_000

COLUMNS = "doc_id long, piece long, start_word long, n_words long, sequence_id long, sequence_words long, position long"


def cost(length: int) -> float:
    """Cost of training on one sequence of a length, padding included."""
    return length * (1 + length / ATTENTION_WORDS)


def best_fit(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every item and fill of every bin; ``sizes`` fall and are at most ``lengths[-1]``."""
    opens = {}
    bins = np.empty(len(sizes), np.int64)
    fill: list[int] = []
    rooms: dict[int, list[int]] = {}
    held = 0  # bit r is set while a bin with room r is open
    capacity: list[int] = []
    for item, size in enumerate(sizes.tolist()):
        above = held >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                held ^= 1 << room
        else:
            if size not in opens:
                opens[size] = min((n for n in lengths if n >= size), key=lambda n: cost(n) / (n // size * size))
            chosen, room = len(fill), opens[size]
            fill.append(0)
            capacity.append(room)
        bins[item] = chosen
        fill[chosen] += size
        room -= size
        if room:
            rooms.setdefault(room, []).append(chosen)
            held |= 1 << room
    return bins, np.array(fill, np.int64)


def pack(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every item and final length of every bin, by the cheapest plan."""
    order = np.argsort(-sizes, kind="stable")
    best = None
    for count in range(1, len(lengths) + 1):
        usable = [n for n in lengths if n <= lengths[count - 1]]
        if sizes[order[0]] > usable[-1]:
            usable.append(min(n for n in lengths if n >= sizes[order[0]]))
        bins, fill = best_fit(sizes[order], usable)
        final = np.array(lengths)[np.searchsorted(lengths, fill)]
        total = float(sum(cost(n) * (final == n).sum() for n in lengths))
        if best is None or total < best[0]:
            best = total, bins, final
    placed = np.empty(len(sizes), np.int64)
    placed[order] = best[1]
    return placed, best[2]


def _plan(docs: pd.DataFrame, lengths: Sequence[int], first_id: int) -> pd.DataFrame:
    """Sequences for a bounded set of ``(doc_id, size)``, ids counted from ``first_id``."""
    longest = lengths[-1]
    size = docs["size"].to_numpy(np.int64)
    pieces = np.maximum(-(-size // longest), 1)
    row = np.repeat(np.arange(len(docs)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    words = np.minimum(size[row] - piece * longest, longest)
    out = pd.DataFrame(
        {"doc_id": docs["doc_id"].array[row], "piece": piece, "start_word": piece * longest, "n_words": words}
    )
    some = np.flatnonzero(words)
    for name in ("sequence_id", "sequence_words", "position"):
        out[name] = pd.array([None] * len(out), "Int64")
    if len(some):
        bins, final = pack(words[some], lengths)
        inside = np.argsort(bins, kind="stable")
        before = np.cumsum(words[some][inside]) - words[some][inside]
        starts = np.flatnonzero(np.diff(bins[inside], prepend=-1))
        position = np.empty(len(some), np.int64)
        position[inside] = before - np.repeat(before[starts], np.diff(starts, append=len(some)))
        out.loc[some, "sequence_id"] = first_id + bins
        out.loc[some, "sequence_words"] = final[bins]
        out.loc[some, "position"] = position
    return out


def _packer(lengths: Sequence[int], together: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch.astype({"doc_id": "Int64"}))
            if sum(map(len, waiting)) >= together:
                plan = _plan(pd.concat(waiting, ignore_index=True), lengths, next_id)
                next_id += len(plan)
                waiting = []
                yield plan
        if waiting:
            yield _plan(pd.concat(waiting, ignore_index=True), lengths, next_id)

    return run


def pack_documents(
    documents: DataFrame, lengths: Sequence[int] = SEQUENCE_WORDS, together: int = PACKED_TOGETHER
) -> DataFrame:
    """Place every word of ``documents(doc_id, text, ...)`` in a training sequence.

    Returns one row per piece: ``doc_id, piece, start_word, n_words,
    sequence_id, sequence_words, position``. Documents longer than the longest
    permitted length are split into pieces of that length and a rest. Pieces of
    one sequence fill it from position 0 without gaps.

    Texts that are NULL or have no word give one row of 0 words without a
    sequence. Repeated rows and rows without an id are packed like any other.
    Each task packs the documents it reads, so nothing is shuffled and a lost
    task is repeated by itself; ``sequence_id`` is unique over the table.
    """
    ship_package(documents.sparkSession)
    sizes = documents.select(F.col("doc_id").cast("long"), word_count(F.col("text")).alias("size"))
    return sizes.mapInPandas(_packer(sorted(lengths), together), COLUMNS)

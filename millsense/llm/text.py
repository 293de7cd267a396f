"""Words, lines and word hashes shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. The column expressions run inside Spark's
generated code; the NumPy functions serve operators that work on Arrow batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACES = b" \t\n\x0b\x0c\r"
_SPACE_FLAGS = bytes(b in _SPACES for b in range(256))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C17  # odd, and 3 mod 4


def word_count(text: Column) -> Column:
    """Number of words of a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES = {
    "up": _powers(_BASE, 1 << 17),
    "down": _powers(pow(_BASE, -1, 1 << 64), 1 << 17),
}


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``length`` of each."""
    if length <= len(_TABLES["up"]):
        return _TABLES["up"], _TABLES["down"]
    return _powers(_BASE, length), _powers(pow(_BASE, -1, 1 << 64), length)


def encode(text: str) -> bytes:
    """UTF-8 bytes of a text; lone surrogates are kept rather than refused."""
    return text.encode("utf-8", "surrogatepass")


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word, in order; A-Z count as a-z when ``lower``.

    All words of a text are hashed together: a running sum of bytes times
    rising powers of the base, from which each word's share is cut out.
    """
    if not text:
        return np.empty(0, np.uint64)
    raw = encode(text)
    starts, ends = word_edges(raw)
    if not len(starts):
        return np.empty(0, np.uint64)
    data = np.frombuffer(raw.translate(_LOWER) if lower else raw, np.uint8)
    up, down = _tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_edges(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of an encoded text start and end."""
    space = np.ones(len(raw) + 2, np.uint8)
    space[1:-1] = np.frombuffer(raw.translate(_SPACE_FLAGS), np.uint8)
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


_STEPS = _powers(0xC2B2AE3D27D4EB4F, 64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; one hash of the whole when there are fewer words."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += words[k : k + len(total)] * _STEPS[k + 1]
    return mix(total + np.uint64(width))

"""Texts of an Arrow batch as flat numpy arrays.

A batch's strings become one array of code points with the offsets of its texts,
so that operators work on all texts of a batch at once. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_BACK = np.uint64(pow(int(HASH_BASE), -1, 2**64))
SLICE_CHARS = 2_000_000


def strings(column: pa.Array) -> list[str]:
    return [text or "" for text in column.to_pylist()]


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding about `limit` characters each; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in a row, and the offset of every text (one more than texts)."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    data = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(data, np.uint32), offsets


def powers(n: int, base: np.uint64 = HASH_BASE) -> np.ndarray:
    """The base to the powers 0 to n - 1, modulo 2**64."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1024), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 2 * SLICE_CHARS:
            _POWERS[int(base)] = known
    return known[:n]


_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of code points: differences of one running sum, shifted back to the same power."""
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * powers(len(points)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(points) + 1, HASH_BACK)[starts])


def gather_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges (start, length), one range after the other."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.arange(total) + np.repeat(shift, lengths)


def word_spans(points: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of word characters inside a text."""
    inside = np.zeros(len(points) + 1, bool)
    inside[:-1] = in_word
    before = np.zeros(len(points) + 1, bool)
    before[1:] = in_word
    cut = np.zeros(len(points) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def letter_table() -> np.ndarray:
    """True for the code points below 0x110000 that are letters, digits or marks of a word."""
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)
    return _LETTERS


_LETTERS: np.ndarray | None = None

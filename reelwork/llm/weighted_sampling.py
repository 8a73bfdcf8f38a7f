"""Word shingles of texts, their weights, and consistent weighted samples of them.

A shingle's weight is damped TF-IDF: between 1 and 1 + TF for repeats in the text,
times between 1 and 1 + IDF for rarity in the corpus. Damping keeps large groups of
near copies together, whose common shingles are frequent because of the copies.
"""

from __future__ import annotations

import numpy as np

from reelwork.llm.text_arrays import code_points, gather_index, letter_table, mix, span_hashes, word_spans

SHINGLE = 5
TF = 0.1
IDF = 0.1
COUNTER_BITS = 18
LEVELS = 16
BANDS = 16
ROWS = 4
DRAWS = 1 << 16


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in a row, how often each occurs there, and text offsets in the row.

    Words are lower-case runs of letters and digits. A text of fewer than SHINGLE words has one shingle of all its words.
    """
    points, offsets = code_points([t.lower() for t in texts])
    starts, ends, owner = word_spans(points, offsets, letter_table()[points])
    words = span_hashes(points, starts, ends)
    counts = np.bincount(owner, minlength=len(texts))
    position = np.arange(len(words)) - (np.cumsum(counts) - counts)[owner]
    left = counts[owner] - position
    found = np.zeros(len(words), np.uint64)
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    for k in range(SHINGLE):
        found = mix(found + np.where(left > k, padded[k : k + len(words)], np.uint64(0)))
    whole = (left >= SHINGLE) | (position == 0)
    found, owner = found[whole], owner[whole]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))) if len(found) else np.zeros(0, np.int64)
    return found[first], np.diff(np.append(first, len(found))), np.searchsorted(owner[first], np.arange(len(texts) + 1))


def rarity(found: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The part of a shingle's weight that comes from a table of document frequencies by hash."""
    seen = frequency[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    return 1 + IDF * (1 - np.log1p(seen) / np.log1p(max(int(frequency.max()), 1)))


def weights(found: np.ndarray, repeats: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Weights from repeats in the text and from a table of document frequencies by hash."""
    return (1 + TF * (1 - 1 / repeats)) * rarity(found, frequency)


def layers(found: np.ndarray, repeats: np.ndarray, offsets: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles with one layer for each repeat: key and weight of every layer, and how many each text has.

    A layer's weight is what that repeat adds to the shingle's weight. It is the same in all texts, so
    the weights of common layers add up to the sum of the lesser weights of common shingles.
    """
    nth = gather_index(np.zeros(len(found), np.int64), repeats)
    added = np.where(nth == 0, 1.0, TF * (1 / np.maximum(nth, 1) - 1 / (nth + 1)))
    keys = np.repeat(found, repeats) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return keys, added * np.repeat(rarity(found, frequency), repeats), np.diff(np.append(0, np.cumsum(repeats))[offsets])


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts, each given by sorted shingles and weights."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    both = b[0][at] == a[0]
    common = float(np.minimum(a[1][both], b[1][at[both]]).sum())
    return common / (float(a[1].sum()) + float(b[1].sum()) - common)


class Sampler:
    """Draws of improved consistent weighted sampling, tabulated by weight level.

    For a shingle of weight S, with r and c from a gamma distribution of shape 2 and b
    uniform, t = floor(ln S / r + b) and a = c / exp(r * (t - b + 1)); the shingle with
    the least a is the sample, told by its hash and t. The hash picks one of DRAWS
    prepared draws and breaks ties among shingles with the same one.
    """

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        r, c, b = random.gamma(2, size=DRAWS), random.gamma(2, size=DRAWS), random.random(DRAWS)
        level = np.linspace(0, np.log((1 + TF) * (1 + IDF)), LEVELS)[:, None]
        self.t = np.floor(level / r + b).astype(np.int64)
        a = np.log(c) - r * (self.t - b + 1)
        self.rank = np.argsort(np.argsort(a, axis=None)).reshape(a.shape).astype(np.uint64) << np.uint64(44)
        self.multipliers = random.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def samples(self, found: np.ndarray, weight: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One column of samples for each text that has shingles: (BANDS * ROWS, texts)."""
        begins = offsets[:-1][np.diff(offsets) > 0]
        level = np.rint(np.log(weight) * (LEVELS - 1) / np.log((1 + TF) * (1 + IDF))).astype(np.int64) * DRAWS
        out = np.zeros((len(self.multipliers), len(begins)), np.uint64)
        rank, t = self.rank.ravel(), self.t.ravel()
        step = np.flatnonzero(np.diff(begins // 200_000, prepend=-1))  # groups of texts whose shingles fit the processor's cache
        for lo, hi in zip(step, np.append(step[1:], len(begins))):
            start, end = begins[lo], begins[hi] if hi < len(begins) else offsets[-1]
            x, own, inner = found[start:end], level[start:end], begins[lo:hi] - start
            for k, multiplier in enumerate(self.multipliers):
                h = x * multiplier
                out[k, lo:hi] = np.minimum.reduceat(rank[own + (h >> np.uint64(48)).astype(np.int64)] | (h & np.uint64((1 << 44) - 1)), inner)
        # the rank tells draw and level, and so t
        of_rank = np.zeros(rank.size, np.int64)
        of_rank[(rank >> np.uint64(44)).astype(np.int64)] = t
        return mix((out & np.uint64((1 << 44) - 1)) + of_rank[(out >> np.uint64(44)).astype(np.int64)].astype(np.uint64))

"""Runs of words that repeat with a period, found by minimizers at several scales.

A run is a stretch of words in which every word equals the one `period` words before it,
long enough to hold the period four times. Inside a run, whatever picks one place of a
window by its content picks the same place again one period later. So at the scale of
2**k words, each window is reduced to its minimizer (the place where the next 2**k words
have the least hash), and two minimizers with equal words at the distance of a period are
the seed of a run, which is then extended to both sides as far as words repeat. Short
periods leave no room for windows; they are found by comparing the words with themselves,
shifted by one to eight words.

All texts of a slice are searched at once, as one row of numbers with a number of its
own between two texts. Scales end where no words of a text repeat any more, for most texts
at the first one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwork.llm.text_arrays import mix, powers, slices, strings

WORD = re.compile(r"[^ \t-\r]+")
#: A run holds its period this many times and has this many words at least.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Periods up to this one are found by shifting the words.
SHIFTED = 8
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def shifted_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Rows (start, end, period) of all stretches that repeat with this period and are long enough."""
    same = np.flatnonzero(words[period:] == words[:-period])
    if not len(same):
        return np.zeros((0, 3), np.int64)
    opens = np.flatnonzero(np.append(True, np.diff(same) != 1))
    first, last = same[opens], same[np.append(opens[1:], len(same)) - 1]
    found = np.stack([first, last + 1 + period, np.full(len(first), period)], axis=1)
    return found[found[:, 1] - found[:, 0] >= max(MIN_WORDS, MIN_REPEATS * period)]


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The place of the least hash, the first one of equals, of every `window` places in a row."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    best, width = np.arange(len(hashes)), 1
    while width < window:
        step = min(width, window - width)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        width += step
    return best[np.append(True, best[1:] != best[:-1])]


class Repeats:
    """How far the words after (or before) two places are equal, for many pairs of places at once."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.powers = powers(self.size + 1)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(hashes * self.powers[:-1], out=self.sums[1:])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self.sums[a + length] - self.sums[a]) * self.powers[b - a] == self.sums[b + length] - self.sums[b]

    def reach(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """Number of equal words from places a < b on, or before them."""
        low, high = np.zeros(len(a), np.int64), self.size - b if forward else a.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = self.equal(a, b, middle) if forward else self.equal(a - middle, b - middle, middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def seeded_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of the runs with periods over SHIFTED; `owner` tells the text of each word."""
    single = mix(words.astype(np.uint64) + np.uint64(1))
    hashes, width, repeats, found = single, 1, None, [np.zeros((0, 3), np.int64)]
    while 2 * width * MIN_REPEATS // 2 < len(words):
        hashes = mix(hashes[:-width] * np.uint64(3) + mix(hashes[width:]))  # of twice as many words
        width *= 2
        if width <= SHIFTED:
            continue
        places = minimizers(hashes, width // 2)
        places = places[np.argsort(hashes[places], kind="stable")]
        a, b = places[:-1], places[1:]
        again = (hashes[a] == hashes[b]) & (owner[a] == owner[b])
        if not again.any():
            break  # no words repeat over this width, so none do over a longer one
        a, period = a[again], (b - a)[again]
        near = (period > width // 2) & (period <= width)
        a, period = a[near], period[near]
        if not len(a):
            continue
        repeats = repeats or Repeats(single)
        start = a - repeats.reach(a, a + period, False)
        end = a + period + repeats.reach(a, a + period, True)
        rows = np.unique(np.stack([start, end, period], axis=1), axis=0)
        rows = rows[rows[:, 1] - rows[:, 0] >= MIN_REPEATS * rows[:, 2]]
        for lo, hi, p in rows.tolist():
            if np.array_equal(words[lo : hi - p], words[lo + p : hi]):
                found.append(np.array([[lo, hi, p]]))
            else:  # hashes of different words were equal
                found.append(shifted_runs(words, p))
    return np.concatenate(found)


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start and period; a stretch with several periods has its least one."""
    found = np.concatenate([*(shifted_runs(words, p) for p in range(1, min(SHIFTED, len(words) - 1) + 1)), seeded_runs(words, owner), np.zeros((0, 3), np.int64)])
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[: len(found)]
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of several texts as rows (start, length, period) in a row, their number in each text, and the texts without the repeats."""
    split = [WORD.findall(text) for text in texts]
    number = defaultdict(count(len(texts)).__next__)  # lower numbers stand between texts
    sizes = np.array([len(words) + 1 for words in split])
    offsets = np.append(0, np.cumsum(sizes))
    row = np.empty(offsets[-1], np.int64)
    for k, words in enumerate(split):
        row[offsets[k] : offsets[k + 1] - 1] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        row[offsets[k + 1] - 1] = k
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = find_runs(row, owner)
    counts = np.bincount(owner[runs[:, 0]], minlength=len(texts))
    change = np.zeros(len(row) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    left = []
    for k, words in enumerate(split):
        left.append(" ".join(words if not counts[k] else [w for w, stays in zip(words, kept[offsets[k] :]) if stays]))
    starts = runs[:, 0] - offsets[owner[runs[:, 0]]]
    return np.stack([starts, runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1), counts, left


def with_runs(docs: DataFrame) -> DataFrame:
    """Add `runs`, the periodic runs of every text by start and period, and `collapsed`, its words without the repeats.

    Words are what stands between blanks. Of each run the first `period` words stay in
    `collapsed`, where one space stands between words. All rows stay; a null or empty text
    has no runs and an empty `collapsed`. Input columns of these names are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c.lower() not in ("runs", "collapsed")])
    at = [c.lower() for c in kept.columns].index("text")
    names = ["start", "length", "period"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column(at))
            for lo, hi in slices(texts):
                found, counts, left = runs_of_texts(texts[lo:hi])
                values = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], names)
                runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, runs, pa.array(left, pa.string())], [*batch.schema.names, "runs", "collapsed"])

    schema = kept.withColumns({"runs": F.lit(None).cast(RUN_TYPE), "collapsed": F.lit(None).cast("string")}).schema
    return kept.mapInArrow(find, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    `exponent_milli` is how often the longest run holds its period, in thousandths. The
    digest of the runs is taken over lines `start,length,period`.
    """
    found = with_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("most"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    period = -F.col("most.shorter")
    return found.select(
        "doc_id", "n_runs", (-F.col("most.before")).alias("start"), F.col("most.length").alias("length"), period.alias("period"),
        F.floor(F.lit(1000) * F.col("most.length") / period).cast("bigint").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )

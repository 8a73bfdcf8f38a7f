"""Benchmark items that occur in documents, whole or in part, but for a few edits.

Long items are searched by overlapping parts, each with its own edits, so that an item is
found where a document quotes a piece of it only. An item that occurs as a whole within
the edits has at least one part that does.

By the q-gram lemma, a passage within k edits of a part of m characters shares at
least m - q + 1 - k * q q-grams with it, and these lie on neighbouring diagonals of the
(text, part) plane. Shared q-grams are counted in bands of diagonals that overlap by
half; only bands that reach the bound are aligned, within the band.

Letters and digits are compared in lower case; everything between them is one blank.
Items of fewer than MIN_CHARS such characters are too common to tell a leak and are
not searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.llm.text_arrays import code_points, gather_index, letter_table, mix, slices, strings

Q = 9
EDITS = 0.07
#: Common q-grams that a band needs at least; short items are allowed fewer edits for it.
MIN_COMMON = 5
MIN_CHARS = Q + MIN_COMMON - 1
#: Characters of a part of a longer item, and from one part to the next. Any quotation of PART + STEP characters holds a whole part.
PART = 100
STEP = 25
#: Items are searched in blocks of about so many characters; one block at a time is sent to the tasks.
BLOCK_CHARS = 2_000_000
SLICE = 1_000_000
#: Equal q-grams of texts and items that are counted at once. Text that repeats itself has very many.
PAIRS = 2_000_000

FIELDS = [T.StructField("leaked_items", T.ArrayType(T.LongType())), T.StructField("leaked_spans", T.ArrayType(T.StringType()))]


def plain(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compared characters of the texts in a row, text offsets in it, and each one's place among all source characters."""
    lowered = [t.lower() for t in texts]
    lowered = [low if len(low) == len(t) else "".join(c.lower()[:1] for c in t) for low, t in zip(lowered, texts)]
    points, offsets = code_points(lowered)
    letters = letter_table()[points]
    blank_before = np.zeros(len(points), bool)
    blank_before[1:] = letters[:-1]
    blank_before[offsets[:-1][offsets[:-1] < len(points)]] = False
    kept = np.flatnonzero(letters | blank_before)
    return np.where(letters[kept], points[kept], 32).astype(np.uint32), np.searchsorted(kept, offsets), kept


def grams(points: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each place on; places near the end have none."""
    n = max(len(points) - Q + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(Q):
        out = out * np.uint64(0x9E3779B97F4A7C15) + points[k : k + n] + np.uint64(1)
    return mix(out)


def part_starts(size: int) -> list[int]:
    """Where the parts of an item of so many characters begin; the last one ends with the item."""
    return [*range(0, size - PART, STEP), max(size - PART, 0)]


@dataclass
class Items:
    """The parts of a block of items: id of the item, characters, and all their q-grams sorted by hash."""

    ids: np.ndarray
    points: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        points, offsets, _ = plain(texts)
        parts = [points[a : b - (b > a and points[b - 1] == 32)] for a, b in zip(offsets, offsets[1:])]
        good = [(k, at) for k, part in enumerate(parts) if len(part) >= MIN_CHARS for at in part_starts(len(part))]
        parts = [parts[k][at : at + PART] for k, at in good]
        sizes = np.array([len(p) for p in parts], np.int64)
        edits = np.minimum(sizes * EDITS, (sizes - Q + 1 - MIN_COMMON) / Q).astype(np.int64)
        keys = np.concatenate([grams(p) for p in parts]) if parts else np.zeros(0, np.uint64)
        owners = np.repeat(np.arange(len(parts)), sizes - Q + 1)
        places = gather_index(np.zeros(len(parts), np.int64), sizes - Q + 1)
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[keys >> np.uint64(44)] = True
        joined = np.concatenate(parts) if parts else points[:0]
        return cls(np.array([ids[k] for k, _ in good], np.int64), joined, np.concatenate([[0], np.cumsum(sizes)]), edits, sizes - Q + 1 - edits * Q, keys[order], owners[order], places[order], seen)


def candidates(items: Items, points: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first and last diagonal) of bands with enough common q-grams.

    Bands are twice as wide as the edits allow a match to drift, and start at every
    half of that, so each match lies in one of them as a whole.
    """
    found = grams(points)
    at = np.flatnonzero(items.seen[found >> np.uint64(44)])
    lo, hi = np.searchsorted(items.keys, found[at], "left"), np.searchsorted(items.keys, found[at], "right")
    longest = int(np.diff(items.offsets).max(initial=0))
    n = int(np.diff(offsets).max(initial=0)) + longest + 2
    keys, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    edges = np.flatnonzero(np.diff(np.cumsum(hi - lo) // PAIRS, prepend=-1))
    for first, last in zip(edges, np.append(edges[1:], len(at))):
        begin, size = lo[first:last], (hi - lo)[first:last]
        hits, place = gather_index(begin, size), np.repeat(at[first:last], size)
        item = items.owners[hits]
        text = np.searchsorted(offsets, place, "right") - 1
        band = (place - offsets[text] - items.places[hits] + longest) // (2 * items.edits[item] + 1)
        # a q-gram of the text counts for the band that begins at its half and for the one before
        key, counts = np.unique((text * len(items.ids) + item) * n + band + 1, return_counts=True)
        keys.append(key)
        sums.append(counts)
    key, code = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(code, np.concatenate(sums), len(key)).astype(np.int64)
    both = counts.copy()
    follows = np.flatnonzero(key[1:] == key[:-1] + 1)
    both[follows] += counts[follows + 1]
    single = np.flatnonzero(both >= items.needed[key // n % len(items.ids)])
    for k in single:
        pair, start = divmod(int(key[k]), n)
        width = int(2 * items.edits[pair % len(items.ids)] + 1)
        first = (start - 1) * width - longest
        yield pair // len(items.ids), pair % len(items.ids), first, first + 2 * width


def align(items: Items, found: np.ndarray, points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between each candidate's item and a passage of its text within its diagonals, and where that passage ends.

    All candidates advance together, one item character at a time.
    """
    text, item, first, last = found.T
    sizes = items.offsets[item + 1] - items.offsets[item]
    step = np.arange(int((last - first).max()))
    outside = np.where(step < (last - first)[:, None], 0, 1 << 20)
    at = offsets[text][:, None] + first[:, None] + np.arange(len(step) + int(sizes.max()))
    inside = (at >= offsets[text][:, None]) & (at < offsets[text + 1][:, None])
    seen = np.where(inside, points[np.clip(at, 0, len(points) - 1)], 0)
    row = outside.copy()
    edits, ends = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    for i in range(int(sizes.max())):
        own = items.points[np.minimum(items.offsets[item] + i, len(items.points) - 1)]
        new = row + (seen[:, i : i + len(step)] != own[:, None])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - step, 1) + step + outside
        done = np.flatnonzero(sizes == i + 1)
        best = row[done].argmin(1)
        edits[done], ends[done] = row[done, best], first[done] + best + i + 1
    return edits, ends


def find_leaks(items: Items, texts: list[str]) -> list[dict[int, tuple[int, int]]]:
    """For every text, the items in it with the source range of the longest passage."""
    points, offsets, kept = plain(texts)
    source = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    passages: list[dict[int, list[tuple[int, int]]]] = [{} for _ in texts]
    found = np.array(list(candidates(items, points, offsets)) if len(items.ids) else [], np.int64).reshape(-1, 4)
    for lo in range(0, len(found), 256):
        some = found[lo : lo + 256]
        edits, ends = align(items, some, points, offsets)
        for k in np.flatnonzero(edits <= items.edits[some[:, 1]]):
            text, item = int(some[k, 0]), int(some[k, 1])
            place = kept[offsets[text] : offsets[text + 1]] - source[text]
            end = int(np.clip(ends[k], 1, len(place)))
            size = int(items.offsets[item + 1] - items.offsets[item])
            passages[text].setdefault(int(items.ids[item]), []).append((int(place[max(end - size, 0)]), int(place[end - 1]) + 1))
    return [{item: longest(spans) for item, spans in found.items()} for found in passages]


def longest(spans: list[tuple[int, int]]) -> tuple[int, int]:
    """The longest range that overlapping spans cover together; the first one of equal length."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return max(joined, key=lambda span: span[1] - span[0])


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `leaked_items` (ids of items found, ascending) and `leaked_spans` (item:start:end, in characters) to documents.

    `benchmark` has (item_id, text). All rows stay, with empty lists where nothing is
    found and for null texts; input columns of these names are replaced. A benchmark of
    any size is searched block by block, each in one pass over the documents.
    """
    named = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = named.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_CHARS) + 1
    marked = docs.drop(*[f.name for f in FIELDS]).withColumns({f.name: F.array().cast(f.dataType) for f in FIELDS})
    at = [c.lower() for c in marked.columns].index("text")
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # BLOCK_CHARS characters or so
        items = docs.sparkSession.sparkContext.broadcast(Items.of([r[0] for r in rows], [r[1] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = strings(batch.column(at))
                before_ids, before_spans = (batch.column(batch.num_columns - k).to_pylist() for k in (2, 1))
                found = [x for lo, hi in slices(texts, SLICE) for x in find_leaks(items.value, texts[lo:hi])]
                ids = [sorted({*old, *new}) for old, new in zip(before_ids, found)]
                spans = [old + [f"{k}:{a}:{b}" for k, (a, b) in sorted(new.items())] for old, new in zip(before_spans, found)]
                columns = [pa.array(ids, pa.list_(pa.int64())), pa.array(spans, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], batch.schema.names)

        marked = marked.mapInArrow(search, marked.schema)
    return marked


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = mark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", (F.size("leaked_items") > 0).alias("leaked"), "leaked_items", "leaked_spans")

"""Text quality classifier: a factorisation machine over words, structure statistics and metadata.

Every word occurrence (hashed), every structure statistic (as a step of its range) and
the stated length is one feature. The machine adds a weight for each feature and the
product of the factor vectors of each pair of features. The sum over all pairs is half
of the squared sum less the sum of squares, so scoring is linear in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.llm.labelled import held_out, labelled_sample, prior_shift
from reelwork.llm.text_arrays import code_points, letter_table, slices, span_hashes, strings, word_spans

WORD_BITS = 16
FACTORS = 8
STEPS = 32
STATISTICS = ("capitals", "digits", "symbols", "blanks", "lines", "word length", "distinct words", "length", "stated length")
SIZE = (1 << WORD_BITS) + STEPS * len(STATISTICS)
#: Labelled texts of each label that training reads, about.
TRAINING_TEXTS = 3000
UPDATES = 600
MOST_ROUNDS = 130
BATCH = 64
RATE = 0.05
PENALTY = 1e-5
THRESHOLD = 0.7

FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, features: np.ndarray, values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text and its summed factors; every text has features."""
        parts = self.factors[features] * values[:, None]
        total = np.add.reduceat(parts, begins)
        squares = np.add.reduceat((parts * parts).sum(1), begins)
        return self.bias + np.add.reduceat(self.weights[features] * values, begins) + 0.5 * ((total * total).sum(1) - squares), total


def features(texts: list[str], stated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all texts in a row, their values, and where each text begins.

    `stated` holds the lengths that the metadata gives, below 0 where there is none.
    The words of a text share one unit of value, as do its statistics.
    """
    points, offsets = code_points(texts)
    letters = letter_table()[points]
    starts, ends, owner = word_spans(points, offsets, letters)
    lowered, lower_offsets = code_points([t.lower() for t in texts])
    if np.array_equal(lower_offsets, offsets):
        hashes = span_hashes(lowered, starts, ends)
    else:  # some capitals become two characters
        hashes = span_hashes(points, starts, ends)
    n = len(texts)
    lengths = np.diff(offsets)
    words = np.bincount(owner, minlength=n)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    digits = (points >= 48) & (points < 58)
    blank = (points == 32) | ((points >= 9) & (points < 14))
    distinct = np.unique(owner.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20)) >> np.uint64(44)
    per_char = np.maximum(lengths, 1)
    shares = [
        count((points != lowered) & letters) / per_char if len(points) == len(lowered) else np.zeros(n),
        count(digits) / per_char,
        count(~letters & ~blank) / per_char,
        count(blank) / per_char,
        count(points == 10) / np.maximum(words, 1),
        np.bincount(owner, ends - starts, n) / np.maximum(words, 1) / 32,
        np.bincount(distinct.astype(np.int64), minlength=n) / np.maximum(words, 1),
    ]
    steps = [np.minimum((np.sqrt(s) * STEPS).astype(np.int64), STEPS - 1) for s in shares]
    steps += [np.minimum(np.log2(np.maximum(size, 0) + 1).astype(np.int64) + 1, STEPS - 1) * (size >= 0) for size in (lengths, stated)]
    base = 1 << WORD_BITS
    structure = np.stack([base + k * STEPS + step for k, step in enumerate(steps)], 1)
    owners = np.concatenate([np.repeat(np.arange(n), len(STATISTICS)), owner])
    order = np.argsort(owners, kind="stable")
    found = np.concatenate([structure.ravel(), (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)])[order]
    values = np.concatenate([np.full(structure.size, len(STATISTICS) ** -0.5), np.maximum(words, 1)[owner] ** -0.5])[order]
    return found, values.astype(np.float32), np.searchsorted(owners[order], np.arange(n))


def fit(found: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Machine:
    """Logistic loss by adaptive gradient steps over shuffled batches; many rounds for few texts."""
    random = np.random.default_rng(seed)
    model = Machine(0.0, np.zeros(SIZE, np.float32), random.normal(0, 0.02, (SIZE, FACTORS)).astype(np.float32))
    past_w, past_v = np.full(SIZE, 1e-3, np.float32), np.full((SIZE, FACTORS), 1e-3, np.float32)
    if not len(labels):
        return model
    for _ in range(min(MOST_ROUNDS, max(1, round(UPDATES * BATCH / len(labels))))):
        order = random.permutation(len(labels))
        for lo in range(0, len(order), BATCH):
            rows = order[lo : lo + BATCH]
            sizes = np.array([len(found[r]) for r in rows])
            at, x = np.concatenate([found[r] for r in rows]), np.concatenate([values[r] for r in rows])
            raw, total = model.raw(at, x, np.cumsum(sizes) - sizes)
            slope = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
            model.bias -= RATE * float(slope.sum())
            step = np.repeat(slope, sizes).astype(np.float32) * x
            pull = step[:, None] * (np.repeat(total, sizes, 0) - model.factors[at] * x[:, None])
            sort = np.argsort(at, kind="stable")
            used, begins = np.unique(at[sort], return_index=True)
            grad_w = np.add.reduceat(step[sort], begins) + PENALTY * model.weights[used]
            grad_v = np.add.reduceat(pull[sort], begins) + PENALTY * model.factors[used]
            past_w[used] += grad_w**2
            past_v[used] += grad_v**2
            model.weights[used] -= RATE * grad_w / np.sqrt(past_w[used])
            model.factors[used] -= RATE * grad_v / np.sqrt(past_v[used])
    return model


def stated_lengths(column: pa.Array) -> np.ndarray:
    return np.array([-1 if x is None else max(int(x), -1) for x in column.to_pylist()], np.int64)


def train(labelled: DataFrame, counts: dict | None = None) -> Machine:
    """Fit to a bounded sample of rows (text, n_chars, label 0 or 1); `counts` tells how many rows of each label it stands for.

    Tasks turn the sample into features; the sample's features are fitted in one place,
    as their number is bounded. Without rows, every score is 0.5.
    """
    schema = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("found", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, stated = strings(batch.column(0)), stated_lengths(batch.column(1))
            for lo, hi in slices(texts):
                found, values, begins = features(texts[lo:hi], stated[lo:hi])
                offsets = pa.array(np.append(begins, len(found)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(2).slice(lo, hi - lo), pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(values, pa.float32()))], schema.names)

    rows = labelled.where(F.col("label").isin(0, 1)).select("text", "n_chars", F.col("label").cast("int")).mapInArrow(extract, schema).toArrow().combine_chunks()
    known = rows["label"].to_numpy().astype(np.float64)
    model = fit(*([x.values.to_numpy() for x in rows[name]] for name in ("found", "values")), known)
    if counts:
        model.bias += prior_shift(counts, known)
    return model


def score(docs: DataFrame, model: Machine) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 from THRESHOLD on) to documents.

    All rows stay; input columns of these names are replaced. A null text counts as
    empty, and an empty one is scored by its structure. A null `n_chars` is a value of its own.
    """
    kept = docs.drop(*[f.name for f in FIELDS])
    names = [c.lower() for c in kept.columns]
    text_at, length_at = names.index("text"), names.index("n_chars")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SIZE rows, whatever the input

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, stated = strings(batch.column(text_at)), stated_lengths(batch.column(length_at))
            for lo, hi in slices(texts):
                raw, _ = shared.value.raw(*features(texts[lo:hi], stated[lo:hi]))
                odds = 1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, pa.array(odds), pa.array((odds >= THRESHOLD).astype(np.int32))], [*batch.schema.names, *[f.name for f in FIELDS]])

    return kept.mapInArrow(rate, T.StructType([*kept.schema.fields, *FIELDS]))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a quarter of the documents is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train(*labelled_sample(docs, labels.where(~held_out(4, 2)), TRAINING_TEXTS))
    return score(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")

"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams by language are summed by Spark over a bounded labelled
sample. Their smoothed log-probabilities are one matrix, sent to all tasks; each batch
of texts is scored by adding the rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.llm.labelled import bounded_sample, held_out
from reelwork.llm.text_arrays import code_points, mix, slices, strings

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
#: Labelled texts of each language that training reads at most.
TRAINING_TEXTS = 3000
UNKNOWN = "und"
SLICE = 500_000

FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-probability by n-gram bucket and language


@cache
def alphabetic() -> np.ndarray:
    """True for all code points that are letters; digits and fractions of any script are none."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the buckets of all n-grams, text after text, and how many each text has.

    Everything that is not a letter counts as one blank; n-grams of blanks alone are left out.
    """
    points, offsets = code_points([f" {t.lower()} " for t in texts])
    letters = alphabetic()[points]
    points = np.where(letters, points, 32).astype(np.uint64)
    grams = np.zeros(len(points), np.uint64)
    some = np.zeros(len(points), bool)
    for order in range(1, max(ORDERS) + 1):
        size = max(len(points) - order + 1, 0)
        grams = grams[:size] << np.uint64(21) | points[order - 1 :]
        some = some[:size] | letters[order - 1 :]
        if order in ORDERS:
            whole = some.copy()
            for k in range(1, order):  # n-grams that reach into the next text
                whole[offsets[1:-1] - k] = False
            before = np.concatenate([[0], np.cumsum(whole)])
            yield mix(grams[whole] + np.uint64(order)) >> np.uint64(64 - BUCKET_BITS), np.diff(before[np.minimum(offsets, size)])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to rows of (text, lang); nulls are left out. Without rows, the model knows no language."""
    counts = T.StructType([T.StructField("lang", T.StringType()), T.StructField("bucket", T.LongType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = strings(batch.column(0)), np.array(batch.column(1).to_pylist(), object)
            for lo, hi in slices(texts, SLICE):
                for lang in set(langs[lo:hi]):
                    for buckets, _ in ngram_buckets([t for t, own in zip(texts[lo:hi], langs[lo:hi]) if own == lang]):
                        totals[lang] = totals.get(lang, 0) + np.bincount(buckets.astype(np.int64), minlength=1 << BUCKET_BITS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], counts.names)

    found = labelled.select("text", "lang").dropna().mapInArrow(count, counts).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    weights = np.full((1 << BUCKET_BITS, len(languages)), SMOOTHING)
    if languages:
        at = np.searchsorted(languages, found["lang"].to_numpy(zero_copy_only=False).astype(str))
        weights[found["bucket"].to_numpy(), at] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(weights / weights.sum(0)).astype(np.float32))


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability, by the mean evidence of an n-gram times the root of their number."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    sums = np.zeros((len(texts), len(model.languages)))
    total = np.zeros(len(texts), np.int64)
    for buckets, counts in ngram_buckets(texts):
        has = counts > 0
        if has.any():
            sums[has] += np.add.reduceat(model.weights[buckets], (np.cumsum(counts) - counts)[has], dtype=np.float64)
        total += counts
    known = total > 0
    sums /= np.sqrt(np.maximum(total, 1))[:, None]
    odds = np.exp(sums - sums.max(1, keepdims=True))
    best = odds.argmax(1)
    score = np.where(known, odds.max(1) / odds.sum(1), 0.0)
    return [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], score


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` to documents, replacing input columns of these names.

    All rows stay. A text that is null or has no letter gets UNKNOWN and the score 0.
    """
    kept = docs.drop(*[f.name for f in FIELDS])
    at = [c.lower() for c in kept.columns].index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets x languages, whatever the input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column(at))
            for lo, hi in slices(texts, SLICE):
                names, scores = predict(shared.value, texts[lo:hi])
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, *[f.name for f in FIELDS]])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, *FIELDS]))


def trained_on(docs: DataFrame, most: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from the documents that are not held out, `most` of each language."""
    rows = docs.where(~held_out(3, 1) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    return train(bounded_sample(rows, "lang", "doc_id", most)[0])


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), trained_on(docs))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")

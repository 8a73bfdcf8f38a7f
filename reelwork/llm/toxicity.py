"""Toxicity scores: a recurrent network reads every overlapping window of a text.

A text's score is that of its worst window. Labels are known for whole texts only, so
training picks the window of each labelled text that looks worst so far: first by the
log-odds of its words and character n-grams, then by the network itself. Tasks pick
the windows; the network is fitted to these in one place, as their number is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.llm.gated_network import GRAM_BITS, NO_WORD, WORD_BITS, Network, Words, sigmoid
from reelwork.llm.labelled import held_out, labelled_sample
from reelwork.llm.text_arrays import code_points, gather_index, letter_table, mix, slices, span_hashes, strings, word_spans

WINDOW = 32
#: Half a window at most, so that a passage of half a window lies in one as a whole, wherever it stands.
STRIDE = 16
GRAM = 4
#: Labelled texts of each label that training reads at most.
TRAINING_TEXTS = 3000
UPDATES = 300
#: Words in fewer training texts than this have no vector of their own.
MIN_TEXTS = 8
ROUNDS = 2
THRESHOLD = 0.7
SLICE = 500_000

FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]


def read_words(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct words of the texts, the number of each word in a row, text offsets in that row, and (points, starts, ends)."""
    points, offsets = code_points([t.lower() for t in texts])
    starts, ends, owner = word_spans(points, offsets, letter_table()[points])
    hashes, first, number = np.unique(span_hashes(points, starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    # each distinct word between blanks, so that n-grams know where words begin and end
    spelled = np.full(int(lengths.sum()) + 2 * len(first), 32, np.uint64)
    begins = np.cumsum(lengths + 2) - lengths - 2
    spelled[gather_index(begins + 1, lengths)] = points[gather_index(starts[first], lengths)]
    counts = np.maximum(lengths + 3 - GRAM, 1) if len(first) else lengths
    at = gather_index(begins, counts)
    padded = np.append(spelled, np.full(GRAM, 32, np.uint64))
    grams = np.zeros(len(at), np.uint64)
    for k in range(GRAM):
        grams = mix(grams + padded[at + k])
    words = Words((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), (grams >> np.uint64(64 - GRAM_BITS)).astype(np.int64), counts)
    return words, number, np.searchsorted(owner, np.arange(len(texts) + 1)), (points, starts, ends)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every window in the row of words, and the text it belongs to; the last one ends with the text."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // STRIDE), 0), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = gather_index(np.zeros(len(sizes), np.int64), counts) * STRIDE
    start = offsets[:-1][owner] + np.minimum(place, np.maximum(sizes[owner] - WINDOW, 0))
    return start, np.minimum(start + WINDOW, offsets[1:][owner]), owner


def network_scores(network: Network, words: Words, number: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Log-odds of every window."""
    gates = np.append(network.inputs(words), network.p["bias"][None], 0)
    row = np.append(number, len(words.buckets))
    out = np.zeros(len(start))
    for lo in range(0, len(start), 4096):
        at = start[lo : lo + 4096] + np.arange(WINDOW)[:, None]
        real = at < end[lo : lo + 4096]
        out[lo : lo + 4096] = network.forward(gates[row[np.where(real, at, len(number))]], real)[0]
    return out


class OddsScorer:
    """Scores a window by its most telling words."""

    def __init__(self, word_odds: np.ndarray, gram_odds: np.ndarray):
        self.word_odds, self.gram_odds = word_odds, gram_odds[:, None]

    def __call__(self, words: Words, number: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        each = np.maximum(self.word_odds[words.buckets] + words.gram_means(self.gram_odds)[:, 0], 0) ** 2
        total = np.concatenate([[0], np.cumsum(each[number])])
        return total[end] - total[start]


class NetworkScorer:
    def __init__(self, network: Network):
        self.network = network

    def __call__(self, words: Words, number: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return network_scores(self.network, words, number, start, end)


def label_odds(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of word and n-gram buckets by the texts of label 1 and 0 that hold them, and which words are frequent. Sums have one row for each bucket at most."""
    schema = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("bucket", T.IntegerType()), T.StructField("n", T.LongType())])
    size = NO_WORD + (1 << GRAM_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size + 1), np.int64)
        for batch in batches:
            for text, label in zip(strings(batch.column(0)), batch.column(1).to_pylist()):
                words = read_words([text])[0]
                total[label, np.unique(np.concatenate([words.buckets, NO_WORD + words.grams]))] += 1
                total[label, size] += 1
        label, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(label, pa.int32()), pa.array(bucket, pa.int32()), pa.array(total[label, bucket])], schema.names)

    found = sample.select("text", "label").mapInArrow(count, schema).groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((2, size + 1))
    total[found["label"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    odds = np.log((total[1] + 0.5) / (total[1, size] + 1)) - np.log((total[0] + 0.5) / (total[0, size] + 1))
    seen = total.sum(0)
    odds = np.where(seen >= MIN_TEXTS, odds * seen / (seen + MIN_TEXTS), 0).astype(np.float32)
    return odds[:NO_WORD], odds[NO_WORD:size], seen[:NO_WORD] >= MIN_TEXTS


def worst_windows(sample: DataFrame, score: OddsScorer | NetworkScorer) -> pa.Table:
    """The window of every text that scores highest, and for label 0 another one chosen by a hash."""
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("label", T.IntegerType())])
    shared = sample.sparkSession.sparkContext.broadcast(score)  # a network or two tables of fixed size

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = strings(batch.column(0)), []
            found = []
            for text, label in zip(texts, batch.column(1).to_pylist()):
                words, number, offsets, (points, starts, ends) = read_words([text])
                start, end, _ = windows(offsets)
                if not len(start):
                    continue
                chosen = {int(shared.value(words, number, start, end).argmax())}
                if label == 0:
                    chosen.add(int(words.buckets.sum()) % len(start))
                for k in chosen:
                    found.append(points[starts[start[k]] : ends[end[k] - 1]].tobytes().decode("utf-32-le", "replace"))
                    labels.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(labels, pa.int32())], schema.names)

    return sample.select("text", "label").mapInArrow(pick, schema).toArrow()


def train(labelled: DataFrame) -> Network:
    """Fit a network to a bounded sample of rows (text, label 0 or 1), which is read several times."""
    sample = labelled.where(F.col("label").isin(0, 1) & F.col("text").isNotNull()).withColumn("label", F.col("label").cast("int"))
    word_odds, gram_odds, frequent = label_odds(sample)
    network = Network()
    network.know(frequent)
    network.p["words"][:NO_WORD, 0] = word_odds / 4
    network.p["grams"][:, 0] = gram_odds / 4
    score: OddsScorer | NetworkScorer = OddsScorer(word_odds, gram_odds)
    for _ in range(ROUNDS):
        picked = worst_windows(sample, score)
        words, number, offsets, _ = read_words(picked["text"].to_pylist())
        at = offsets[:-1, None] + np.arange(WINDOW)
        table = np.where(at < offsets[1:, None], np.append(number, -1)[np.minimum(at, len(number))], -1)
        full = np.diff(offsets) > 0
        network.fit(words, table[full], picked["label"].to_numpy()[full].astype(np.float64), UPDATES)
        score = NetworkScorer(network)
    return network


def rate_texts(network: Network, texts: list[str]) -> np.ndarray:
    """The probability of each text's worst window; 0 for a text without a word."""
    words, number, offsets, _ = read_words(texts)
    start, end, owner = windows(offsets)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner, network_scores(network, words, number, start, end))
    return np.where(np.isfinite(worst), sigmoid(worst), 0.0)


def rate(docs: DataFrame, network: Network) -> DataFrame:
    """Add `score` (0 to 1, higher is more toxic) and `predicted` (1 from THRESHOLD on) to documents.

    All rows stay; input columns of these names are replaced. Null texts and texts without a word score 0.
    """
    kept = docs.drop(*[f.name for f in FIELDS])
    at = [c.lower() for c in kept.columns].index("text")
    shared = docs.sparkSession.sparkContext.broadcast(network)  # of a fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column(at))
            for lo, hi in slices(texts, SLICE):
                found = rate_texts(shared.value, texts[lo:hi])
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))], [*batch.schema.names, *[f.name for f in FIELDS]])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, *FIELDS]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a third of the documents is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    sample, _ = labelled_sample(docs, labels.where(~held_out(3, 1)), TRAINING_TEXTS)
    network = train(sample)
    return rate(docs, network).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")

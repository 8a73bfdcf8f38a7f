"""Words that are one letter away from a more frequent word, found by PartEnum signatures.

A word's letters, told apart by how often they occurred before in the word, are a set, that is
a binary vector. One replaced letter changes at most two places of it, one letter more or less
changes one. The places are dealt to groups, so two words that differ in at most k places
have all but k groups in common. Every choice of the groups but k gives a signature of the
word; equal signatures are joined, and the pairs are verified by their edit distance.

Signatures hold the length of the words they pair, either equal lengths or a word and
one with a letter more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.llm.text_arrays import code_points, mix, slices, strings
from reelwork.session import shared_dir

#: Letters of a word: ASCII letters and the second half of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A variant's form is at least this many times as frequent.
MORE_FREQUENT = 2
#: Groups of places for words of equal length (two places differ) and for words with a letter more (one place differs).
REPLACED_GROUPS = 7
INSERTED_GROUPS = 4
REPLACED = list(combinations(range(REPLACED_GROUPS), REPLACED_GROUPS - 2))
INSERTED = list(combinations(range(INSERTED_GROUPS), INSERTED_GROUPS - 1))


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words of the texts that are long and frequent enough; only A-Z are put in lower case."""
    lower = F.translate("text", UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def group_hashes(letters: np.ndarray, owner: np.ndarray, words: int, groups: int) -> np.ndarray:
    """A hash of the letters that every word has in each group: (groups, words)."""
    order = np.lexsort((letters, owner))
    letters, owner = letters[order], owner[order]
    opens = np.append(True, (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1]))[: len(letters)]
    place = np.arange(len(letters))
    before = place - np.maximum.accumulate(np.where(opens, place, 0))
    hashed = mix((letters.astype(np.uint64) << np.uint64(32)) + before.astype(np.uint64) + np.uint64(1))
    out = np.zeros((groups, words), np.uint64)
    np.bitwise_xor.at(out, ((hashed % np.uint64(groups)).astype(np.int64), owner), hashed)
    return out


def signatures(words: list[str]) -> np.ndarray:
    """Signatures of every word, in a row for each word: for words as long, for longer words, for shorter words."""
    letters, offsets = code_points(words)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(words)), sizes)
    rows = []
    for kind, groups, choices, length in ((0, REPLACED_GROUPS, REPLACED, sizes), (1, INSERTED_GROUPS, INSERTED, sizes), (1, INSERTED_GROUPS, INSERTED, sizes - 1)):
        hashes = group_hashes(letters, owner, len(words), groups)
        for number, choice in enumerate(choices):
            key = mix(length.astype(np.uint64) * np.uint64(1000) + np.uint64(2 * number + kind + 1))
            for group in choice:
                key = mix(key + hashes[group])
            rows.append(key)
    return np.stack(rows, axis=1)


def with_signatures(counts: DataFrame) -> DataFrame:
    """(key, side, word, n): side 0 meets side 0, side 1 (the shorter word) meets side 2."""
    schema = T.StructType([*counts.select("word", "n").schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = strings(batch.column(0))
            for lo, hi in slices(words):
                keys = signatures(words[lo:hi])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, lists], schema.names)

    rows = counts.select("word", "n").mapInArrow(sign, schema).select("word", "n", F.posexplode("keys").alias("at", "key"))
    side = F.when(F.col("at") < len(REPLACED), 0).when(F.col("at") < len(REPLACED) + len(INSERTED), 1).otherwise(2)
    return rows.select("key", side.cast("byte").alias("side"), "word", "n")


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all words that differ by one letter inserted, deleted or replaced, in both directions."""
    rows = with_signatures(counts)
    a, b = (rows.select("key", *[F.col(c).alias(f"{c}_{k}") for c in ("side", "word", "n")]) for k in "ab")
    meet = F.expr("(side_a = 0 and side_b = 0 and word_a < word_b or side_a = 1 and side_b = 2) and levenshtein(word_a, word_b, 1) = 1")
    pairs = a.join(b, (a["key"] == b["key"]) & meet).select("word_a", "n_a", "word_b", "n_b").distinct()
    ends = [F.struct(*[F.col(f"{c}_{k}").alias(name) for k, c, name in ((x, "word", "word"), (x, "n", "n"), (y, "word", "other"), (y, "n", "other_n"))]) for x, y in ("ab", "ba")]
    return pairs.select(F.explode(F.array(*ends)).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from links (word, form) without circles: each round doubles the steps that are followed."""
    now = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while now.where("moved").limit(1).count():
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
    return now.select("word", "root")


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Frequent words with the form that each is a variant of: (word, form, root, n, n_near, form_n).

    n_near counts the words one letter away. The most frequent of these, the first in
    code-point order of equals, is the form if it is MORE_FREQUENT times as frequent
    as the word, else form and form_n are null. Root is where following the forms ends. Null
    texts have no words.
    """
    shared_dir(docs.sparkSession)  # sets the folder of checkpoints
    counts = word_counts(docs).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left")
    is_form = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

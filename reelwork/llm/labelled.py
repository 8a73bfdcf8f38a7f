"""Labelled training samples and the split that keeps rows for testing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwork.session import shared_dir


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Rows that training must not see: those whose crc32 of the key as text has this remainder. Without a key: not held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> tuple[DataFrame, dict]:
    """About `most` rows of every label value, and how many rows each value has in all.

    A hash of the key chooses the rows, so that reruns choose alike.

    The counts by label are collected: one small row for each label value.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0), counts
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, most / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003), counts


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[DataFrame, dict]:
    """Documents with a label 0 or 1, about `most` of each, and how many documents have either label.

    `labels` has (doc_id, label). The choice is made on the labels alone, so that of all texts
    only the chosen ones are moved; they are stored, as training reads them many times.
    Of rows with the same doc_id and label, one is taken.
    """
    shared_dir(docs.sparkSession)  # sets the folder of checkpoints
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    chosen, counts = bounded_sample(known, "label", "doc_id", most)
    rows = docs.join(F.broadcast(chosen), "doc_id")  # about `most` ids of each label
    return rows.dropDuplicates(["doc_id", "label"]).checkpoint(), counts


def prior_shift(counts: dict, sampled: np.ndarray) -> float:
    """What to add to log-odds learned from sampled labels 0 and 1, so that they fit the shares of all rows."""
    ones = float((sampled == 1).sum())
    return float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)) - np.log((ones + 1) / (len(sampled) - ones + 1)))

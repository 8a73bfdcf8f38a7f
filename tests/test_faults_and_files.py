"""Laws of fault injection, re-cutting and the byte decoders, checked against plain Python."""

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from reelwork.operators import coverage, words
from reelwork.sources import read_table
from tests import bruteforce

TS = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _recut(chunks, size):
    out = coverage.rechunk_files(chunks, size).withColumn("path", F.col("file_name"))
    return out.withColumn("received_at", F.lit(TS))


def test_rechunk_law(spark, sf01):
    chunks = read_table(spark, sf01, "media_chunks")
    runs = bruteforce.runs(chunks.toPandas())
    got, bad = coverage.rechunk_files_with_quarantine(chunks, 5000)
    for r in got.collect():
        run = next(b for s, b in runs[r.file_name] if s <= r.start < s + len(b))
        s0 = next(s for s, b in runs[r.file_name] if s <= r.start < s + len(b))
        assert bytes(r.content) == run[r.start - s0 : r.start - s0 + r.length]


def test_split_concatenates_to_file(spark, sf01):
    chunks = read_table(spark, sf01, "media_chunks")
    whole = bruteforce.whole_files(chunks.toPandas())
    pieces = {}
    for r in coverage.split_files(chunks, 10_000).orderBy("file_name", "piece").collect():
        pieces.setdefault(r.file_name, bytearray()).extend(r.content)
        assert r.name == f"{r.file_name}_chunk{r.piece}"
    assert {k: bytes(v) for k, v in pieces.items()} == whole


def test_line_budget(spark):
    # made-up notes: three lines, budget cuts the third
    lines = spark.createDataFrame(
        [("f", 1, "abc"), ("f", 2, "de"), ("f", 3, "fghij"), ("g", 1, "x")], "file_name string, line_no bigint, line string"
    )
    got = {r.file_name: (bytes(r.buffer), r.lines, r.filled) for r in words.line_budget_accumulation(lines, budget=9).collect()}
    assert got == {"f": (b"abc\nde\nfg", 2, True), "g": (b"x\n", 1, False)}

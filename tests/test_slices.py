"""Rows with long binary values reach Python a few megabytes at a time, and nothing is lost between slices."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from reelwork.functions.slices import SLICE_BYTES, slices
from reelwork.operators.codes import start_code_index
from reelwork.operators.frames import join_bytes

NOW = dt.datetime(2026, 3, 2)
SCHEMA = "path string, file_name string, start long, length long, content binary, received_at timestamp"


def test_a_large_batch_comes_in_small_frames():
    batch = pa.RecordBatch.from_pydict({"k": [None, *range(1, 1000)], "content": [bytes(20_000)] * 1000})
    frames = list(slices(iter([batch, batch.slice(0, 0), batch.slice(0, 1)])))
    assert max(frame.content.map(len).sum() for frame in frames) <= SLICE_BYTES
    assert [k for frame in frames for k in frame.k] == [None, *range(1, 1000), None]


def test_bytes_are_joined_unchanged_and_without_python(spark):
    parts = [bytes(range(256)), b"", b"\xff\xc3\x00", b"\xa9"]
    joined = spark.createDataFrame([(1, parts), (2, [])], "k int, p array<binary>").select("k", join_bytes(F.col("p")).alias("b"))
    assert {r.k: bytes(r.b) for r in joined.collect()} == {1: b"".join(parts), 2: b""}
    assert "Python" not in joined._jdf.queryExecution().executedPlan().toString()

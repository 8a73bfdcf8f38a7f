"""Results must not depend on how short the delivered chunks are; small cases with answers worked out by hand."""

import datetime as dt

import pytest

from reelwork.operators import coverage, words
from reelwork.operators.chunks import chunk_layout, latest_chunks

NOW = dt.datetime(2026, 3, 2)


def chunks(spark, data: bytes, size: int, name: str = "a.ts"):
    rows = [("/in/" + name, name, k, len(data[k : k + size]), data[k : k + size], NOW) for k in range(0, len(data), size)]
    return spark.createDataFrame(rows, "path string, file_name string, start long, length long, content binary, received_at timestamp")


@pytest.mark.parametrize("size", [1, 7, 40, 997])
def test_read_ahead_spans_any_number_of_chunks(spark, size):
    data = bytes(k * 7 % 251 for k in range(1200))
    rows = chunk_layout(latest_chunks(chunks(spark, data, size))).select("start", "end", "ahead").collect()
    assert len(rows) == -(-len(data) // size)
    for row in rows:
        assert bytes(row.ahead) == data[row.end : row.end + 256]


def test_gap_is_counted_after_the_chunk_before(spark):
    made = [("/a", "a", s, e - s, bytes(e - s), NOW) for s, e in ((0, 100), (10, 20), (100, 105))]
    df = spark.createDataFrame(made, "path string, file_name string, start long, length long, content binary, received_at timestamp")
    row = coverage.file_byte_totals(df).first()
    assert (row.gaps, row.overlaps) == (1, 1)


def test_line_after_a_full_buffer_marks_it_filled(spark):
    lines = spark.createDataFrame([("f", 1, "123456789"), ("f", 2, "x"), ("g", 1, "ab")], "file_name string, line_no long, line string")
    got = {r.file_name: (bytes(r.buffer), r.lines, r.filled) for r in words.line_budget_accumulation(lines, 10).collect()}
    assert got == {"f": (b"123456789\n", 1, True), "g": (b"ab\n", 1, False)}

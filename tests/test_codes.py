from datetime import datetime, timezone

from reelwork.operators.codes import section_map, start_code_histogram, start_code_index
from reelwork.sources import read_table
from tests import bruteforce


def _chunks_from_bytes(spark, files: dict[str, bytes], size: int):
    rows = []
    for name, data in files.items():
        for s in range(0, len(data), size):
            rows.append((f"/in/{name}", name, s, len(data[s : s + size]), data[s : s + size], datetime(2026, 3, 2, tzinfo=timezone.utc)))
    return spark.createDataFrame(rows, "path string, file_name string, start bigint, length bigint, content binary, received_at timestamp")


def test_known_codes_any_chunk_size(spark):
    data = bytes.fromhex("000001B3AA000001B800")
    for size in (1, 2, 3, 4, 5, 6, 10):
        got = start_code_index(_chunks_from_bytes(spark, {"f.m2v": data}, size)).orderBy("offset").collect()
        assert [(r.offset, r.code) for r in got] == [(0, 0xB3), (5, 0xB8)], size


def test_overlapping_pattern(spark):
    data = bytes.fromhex("0000000001B5")
    got = start_code_index(_chunks_from_bytes(spark, {"f": data}, 3)).collect()
    assert [(r.offset, r.code) for r in got] == [(2, 0xB5)]


def test_index_matches_bruteforce(spark, sf01):
    chunks = read_table(spark, sf01, "media_chunks")
    got = sorted(tuple(r) for r in start_code_index(chunks).collect())
    assert got == sorted(bruteforce.codes(chunks.toPandas()))


def test_histogram_counts(spark, sf01):
    chunks = read_table(spark, sf01, "media_chunks")
    hist = start_code_histogram(chunks)
    assert hist.agg({"n": "sum"}).collect()[0][0] == start_code_index(chunks).count()


def test_sections_add_up_within_runs(spark, sf01):
    chunks = read_table(spark, sf01, "media_chunks")
    secs = section_map(chunks).toPandas()
    expected = {}
    for name, rs in bruteforce.runs(chunks.toPandas()).items():
        for s, b in rs:
            first = next((i for i in range(len(b) - 3) if b[i] == 0 and b[i + 1] == 0 and b[i + 2] == 1), None)
            if first is not None:
                expected[(name, s)] = len(b) - first
    got = {}
    for name, rs in bruteforce.runs(chunks.toPandas()).items():
        for s, b in rs:
            inside = secs[(secs.file_name == name) & (secs.offset >= s) & (secs.offset < s + len(b))]
            if len(inside):
                got[(name, s)] = int(inside.length.sum())
    assert got == expected


def test_section_code_rule(spark):
    data = bytes.fromhex("000001B3 1234 000001 00 5F".replace(" ", ""))
    got = section_map(_chunks_from_bytes(spark, {"f": data}, 4)).orderBy("offset").collect()
    assert [(r.offset, r.section, r.length) for r in got] == [(0, 0xB31, 6), (6, 0x005, 5)]

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelwork.operators import demux
from reelwork.operators.coverage import rechunk_files
from reelwork.sources import read_table
from tests import bruteforce


def _tables(spark, folder):
    return read_table(spark, folder, "media_chunks"), read_table(spark, folder, "media_files")


def _recut(spark, chunks, size):
    """The same bytes cut into chunks of another size (a delivery time is made up for the test)."""
    out = rechunk_files(chunks, size).withColumn("path", F.col("file_name"))
    return out.withColumn("received_at", F.lit(datetime(2026, 3, 2, tzinfo=timezone.utc)))


def _files_by_kind(files_pdf, kind):
    f = files_pdf.copy()
    f["kind"] = f["container"].str.strip().str.lower()
    return f[f.kind == kind]


@pytest.mark.parametrize("size", [None, 997])
def test_transport_packets_match_sequential_walk(spark, sf01, size):
    chunks, files = _tables(spark, sf01)
    if size:
        chunks = _recut(spark, chunks, size)
    got = {(r.file_name, r.offset): (r.skipped, r.payload) for r in demux.transport_packets(chunks, files).collect()}
    whole = bruteforce.whole_files(read_table(spark, sf01, "media_chunks").toPandas())
    expected = {}
    for name in _files_by_kind(files.toPandas(), "ts").file_name:
        if name in whole:
            for off, skipped, payload in bruteforce.ts_walk(whole[name]):
                expected[(name, off)] = (skipped, payload)
    assert got == expected


@pytest.mark.parametrize("size", [None, 301])
def test_program_stream_walk_and_demux(spark, sf01, size):
    chunks, files = _tables(spark, sf01)
    if size:
        chunks = _recut(spark, chunks, size)
    whole = bruteforce.whole_files(read_table(spark, sf01, "media_chunks").toPandas())
    ps = _files_by_kind(files.toPandas(), "ps")
    steps = {(r.file_name, r.offset): (r.code, r.size, r.junk) for r in demux.program_stream_packets(chunks, files).collect()}
    data = {(r.file_name, r.offset): r.data for r in demux.demux_program_stream(chunks, files).collect()}
    exp_steps, exp_data = {}, {}
    for name, track in zip(ps.file_name, ps.track):
        if name not in whole:
            continue
        for off, code, sz, junk, _ in bruteforce.ps_walk(whole[name]):
            exp_steps[(name, off)] = (code, sz, junk)
        for off, code, _, _, body in bruteforce.ps_walk(whole[name], lambda sid, t=int(track): sid == 0xE0 + t):
            if body:
                exp_data[(name, off)] = body
    assert steps == exp_steps
    assert {k: bytes(v) for k, v in data.items()} == exp_data


@pytest.mark.parametrize("size", [None, 513])
def test_pva_demux(spark, sf01, size):
    chunks, files = _tables(spark, sf01)
    if size:
        chunks = _recut(spark, chunks, size)
    whole = bruteforce.whole_files(read_table(spark, sf01, "media_chunks").toPandas())
    got = {(r.file_name, r.offset): (r.pts, bytes(r.data)) for r in demux.demux_pva(chunks, files).collect()}
    expected = {}
    for name in _files_by_kind(files.toPandas(), "pva").file_name:
        if name in whole:
            for off, pts, body in bruteforce.pva_walk(whole[name]):
                expected[(name, off)] = (pts, body)
    assert got == expected


def test_es_offsets_concatenate(spark, sf01):
    chunks, files = _tables(spark, sf01)
    rows = demux.demux_transport_stream(chunks, files).orderBy("file_name", "offset").collect()
    pos = {}
    for r in rows:
        assert r.es_offset == pos.get(r.file_name, 0)
        pos[r.file_name] = r.es_offset + len(r.data)

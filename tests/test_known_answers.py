"""Known answers from hand-built inputs, and laws the jobs must keep."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from reelwork.functions.binary import be8_to_long, pack_label, unpack_image
from reelwork.operators import frames as fr
from reelwork.operators import headers as hd
from reelwork.operators import words

TS = datetime(2026, 3, 2, tzinfo=timezone.utc)
FRAME_SCHEMA = "file_name string, chunk_start bigint, display_no int, offset bigint, state string, payload binary"


def _events(spark, sizes):
    rows = [("f.m2v", 0, i, i, "SLICE", b"x" * s if s is not None else None) for i, s in enumerate(sizes)]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_sampling_known_answers(spark):
    frames = _events(spark, [1] * 17)
    five = fr.frame_sampling(frames, every=5).orderBy("decoder_frame").collect()
    assert [(r.decoder_frame, r.frame_label) for r in five] == [(5, 0), (10, 5), (15, 10)]
    three = fr.frame_sampling(frames, every=3).orderBy("decoder_frame").collect()
    assert [(r.decoder_frame, r.frame_label) for r in three] == [(6, 0), (9, 3), (12, 6), (15, 9)]
    everything = fr.frame_sampling(frames, every=0).orderBy("decoder_frame").collect()
    assert [r.decoder_frame for r in everything] == list(range(4, 17))
    assert [r.frame_label for r in everything] == list(range(13))


def test_budget_known_answer(spark):
    rows = fr.frame_budget_admission(_events(spark, [5, 9, 3, 4]), cap=12).orderBy("display_no").collect()
    assert [(r.admitted, r.end_offset) for r in rows] == [(True, 5), (False, None), (True, 8), (False, None)]


def test_blobs_slice_back_to_admitted_payloads(spark, sf01):
    frames = spark.read.parquet(f"{sf01}/decoded_frames.parquet")
    slices = fr.frame_slices_from_blobs(frames, cap=2000)
    admitted = fr.budget_admission(frames, cap=2000).where("admitted")
    got = sorted((r.file_name, r.chunk_start, bytes(r.frame)) for r in slices.collect())
    want = sorted((r.file_name, r.chunk_start, bytes(r.payload)) for r in admitted.collect())
    assert got == want
    blobs = fr.chunk_frame_blobs(frames, cap=2000).collect()
    assert all(b.ends[-1] == len(b.blob) for b in blobs)


def test_counters_add_up(spark, sf01):
    frames = spark.read.parquet(f"{sf01}/decoded_frames.parquet")
    for r in fr.decode_counters(frames, cap=3000).collect():
        assert r.frames == r.written + r.refused
        assert r.bytes_written < 3000


def test_pack_unpack_known_answers(spark):
    df = spark.createDataFrame([(1134, bytes.fromhex("FFD8")), (-1, b"")], "label bigint, payload binary")
    packed = df.select(pack_label("label", "payload").alias("v")).collect()
    assert packed[0].v.hex().upper() == "000000000000046EFFD8"
    assert packed[1].v.hex().upper() == "FF" * 8
    back = df.select(pack_label("label", "payload").alias("v")).select(
        be8_to_long("v").alias("l"), unpack_image("v").alias("i")
    ).collect()
    assert [(r.l, bytes(r.i)) for r in back] == [(1134, bytes.fromhex("FFD8")), (-1, b"")]


def test_word_count_known_answer(spark):
    # a made-up line with mixed separators
    lines = spark.createDataFrame([(" a  b\ta\n",), ("",), ("a b\fB\r",)], "line string")
    got = {r.word: r.n for r in words.word_count(lines).collect()}
    assert got == {"a": 2, "b": 1, "a b": 1, "B": 1}


def test_sidecar_write_then_read(spark):
    values = [720, 576, 360, 576, 13107150, 356352, 165, 720, 576, 720, 576, 1, 1, 1080000, 133, 0, 0, 0]
    cols = ", ".join(f"{f} {'smallint' if f in hd.SHORT_FIELDS else 'int'}" for f in hd.HEADER_FIELDS)
    headers = spark.createDataFrame([("sample.m2v", *values)], f"file_name string, {cols}")
    written, broken = hd.write_header_sidecars_with_quarantine(headers)
    body = written.first().body
    assert body.startswith(bytes.fromhex("0003373230000 10A".replace(" ", "")))
    side = spark.createDataFrame(
        [("sample.m2v", "/side/sample.m2v_sequence_info.txt", body.decode("latin-1"), TS)],
        "file_name string, sidecar_path string, body string, written_at timestamp",
    )
    back = hd.read_header_sidecars(side).first()
    assert [back[f] for f in hd.HEADER_FIELDS] == values
    assert broken.count() == 0
    desc = hd.header_descriptions_with_quarantine(hd.read_header_sidecars(side))[0].first()
    assert (desc.fps, desc.profile, desc.chroma) == ("25", "422@ML", "4:2:2")
    assert desc.flag_words == ["MPEG2", "PROG"]


def test_ten_character_values_are_set_aside(spark):
    values = [1234567890] + [1] * 13 + [0, 0, 0, 0]
    cols = ", ".join(f"{f} {'smallint' if f in hd.SHORT_FIELDS else 'int'}" for f in hd.HEADER_FIELDS)
    headers = spark.createDataFrame([("big.m2v", *values)], f"file_name string, {cols}")
    written, broken = hd.write_header_sidecars_with_quarantine(headers)
    assert written.count() == 0 and broken.count() == 1


def test_fps_text(spark):
    df = spark.createDataFrame([(1080000,), (900900,), (1126125,)], "p int")
    assert [r.t for r in df.select(hd.fps_text(F.col("p")).alias("t")).collect()] == ["25", "29.97", "23.98"]


def test_stream_header_of_a_hand_built_first_chunk(spark):
    # sequence header 720x576, aspect 1, 25 Hz, bit_rate 262143, vbv 174; extension 4:2:2, progressive, profile 0x85
    seq = bytes.fromhex("000001B3") + (
        (720 << 52) | (576 << 40) | (1 << 36) | (3 << 32) | (262143 << 14) | (1 << 13) | (174 << 3)
    ).to_bytes(8, "big")
    ext = bytes.fromhex("000001B5") + ((1 << 44) | (0x85 << 36) | (1 << 35) | (2 << 33) | (1 << 16)).to_bytes(6, "big")
    body = b"\x11\x22" + seq + ext + b"\x00" * 8
    chunks = spark.createDataFrame(
        [("/in/s.m2v", "s.m2v", 0, len(body), body, TS)],
        "path string, file_name string, start bigint, length bigint, content binary, received_at timestamp",
    )
    h = hd.extract_stream_headers(chunks).first()
    assert (h.width, h.height, h.chroma_width, h.chroma_height) == (720, 576, 360, 576)
    assert (h.byte_rate, h.vbv_buffer_size, h.frame_period, h.profile_level_id) == (13107150, 356352, 1080000, 133)
    assert (h.flags, h.pixel_width, h.pixel_height) == (165, 1, 1)

"""Picture, sequence-header and raw-file jobs on small made-up streams."""

from reelwork.operators import coverage, pictures, raw_files

CHUNKS = "path string, file_name string, start long, content binary, received_at timestamp"


def code(value: int, *after: int) -> bytes:
    return bytes([0, 0, 1, value, *after])


def header(width: int, low_delay: int = 0, quantiser: int = 0) -> bytes:
    """A sequence header of 64 lines with its extension: progressive, 4:2:0."""
    head = (width << 20 | 64 << 8 | 2 << 4 | 3).to_bytes(4, "big") + (1000 << 14 | 1 << 13 | 112 << 3 | quantiser).to_bytes(4, "big")
    return code(0xB3, *head) + code(0xB5, *(1 << 44 | 0x48 << 36 | 1 << 35 | 1 << 33 | 1 << 16 | low_delay << 7).to_bytes(6, "big"))


def picture(kind: int, number: int, structure: int = 3, top: int = 0, repeat: int = 0, progressive: int = 0) -> bytes:
    return code(0, *(number << 22 | kind << 19).to_bytes(4, "big")) + code(0xB5, 0x8F, 0xFF, 0xF0 | structure, top << 7 | repeat << 1, progressive << 7)


def chunks(spark, files: dict[str, bytes], size: int):
    rows = [(n, n, k, bytearray(b[k : k + size]), None) for n, b in files.items() for k in range(0, len(b), size)]
    return spark.createDataFrame(rows, CHUNKS)


def test_sequence_changes(spark):
    parts = [header(320), header(320, quantiser=1), header(352), header(350), code(0xB7), header(350), header(350, low_delay=1)]
    want = [("SEQUENCE", False), ("SEQUENCE_REPEATED", False), ("SEQUENCE_MODIFIED", True), ("SEQUENCE_MODIFIED", False), ("SEQUENCE", False), ("SEQUENCE_MODIFIED", True)]
    for size in (7, 1000):
        found = pictures.sequence_changes(chunks(spark, {"f": b"".join(parts)}, size)).orderBy("offset").collect()
        assert [(r.state, r.invalid) for r in found] == want


def test_coded_pictures(spark):
    stream = picture(1, 5, progressive=1) + picture(2, 6, repeat=1, top=1) + picture(2, 7, structure=1) + picture(3, 7, structure=2) + picture(3, 8, structure=1)
    stream += code(0, 0, 8, 0, 0) + code(1) + header(320) + picture(1, 9, repeat=1) + picture(1, 1023, repeat=1, top=1)
    want = [
        ("I", 5, True, False, 2, False), ("P", 6, False, True, 3, False), ("P", 7, False, False, 1, False), ("B", 7, False, False, 1, True),
        ("B", 8, False, False, 1, False), ("I", 0, None, None, None, False), ("I", 9, False, False, 4, False), ("I", 1023, False, True, 6, False),
    ]
    for size in (5, 1000):
        found = pictures.coded_pictures(chunks(spark, {"f": stream}, size)).orderBy("offset").collect()
        assert [tuple(r)[2:] for r in found] == want


def test_undecoded_pictures(spark):
    stream = picture(1, 0) * 3
    size = len(picture(1, 0))
    files = spark.createDataFrame([(1, "/a/f", "f", " ES"), (2, "/a/g", "g", "ts")], "file_id long, path string, file_name string, container string")
    events = [("f", 0, b""), ("f", 0, None), ("f", size, None), ("f", 3, b"x"), ("g", 3, b"x")]
    frames = spark.createDataFrame([(n, o, None if p is None else bytearray(p)) for n, o, p in events], "file_name string, offset long, payload binary")
    found = pictures.undecoded_pictures(files, chunks(spark, {"f": stream, "g": stream}, 9), frames).collect()
    assert {(r.file_name, r.offset, r.problem) for r in found} == {("f", size, "no_image"), ("f", 2 * size, "not_decoded"), ("f", 3, "no_picture")}


def test_raw_files_against_their_chunks(spark, scratch):
    body = bytes(range(1, 101)) + code(0xB3) + bytes(70_000) + code(0xB7, 5)
    rows = [(1, "f", 1000, body), (2, "f", 0, body), (3, "none", 0, b"abc"), (4, "f", 1000, b"")]
    raw = spark.createDataFrame([(i, n, s, bytearray(b)) for i, n, s, b in rows], "raw_id long, file_name string, start long, content binary")
    changed = body[:60] + b"\xff" + body[61:90]
    sent = [(900, bytes(100) + body[:50]), (1050, changed[50:]), (1095, body[95:])]
    delivered = spark.createDataFrame([("f", "f", s, bytearray(b), None) for s, b in sent], CHUNKS)
    audit = {r.raw_id: tuple(r)[2:] for r in raw_files.delivery_audit(raw, delivered).collect()}
    assert audit[1] == (len(body), 3, 1, 5, 1060)
    assert audit[2][:2] == (len(body), 3) and audit[2][3:] == (900 + 5, 0)
    assert audit[3] == (3, 0, 0, 3, 0) and audit[4] == (0, 0, 0, 0, None)

    end = 100 + 4 + 70_000
    for size in (102, 65_536):
        found = raw_files.raw_file_start_codes(raw, delivered, f"{scratch}/{size}", size).collect()
        assert {tuple(r) for r in found} == {(i, "f", s + o, c, i == 1) for i, s in ((1, 1000), (2, 0)) for o, c in ((100, 0xB3), (end, 0xB7))}


def test_overlapping_chunks_are_cut_once(spark):
    parts = [(0, b"0123456789"), (3, b"xx"), (8, b"yyabc"), (13, b"de")]
    delivered = spark.createDataFrame([("f", "f", s, bytearray(b), None) for s, b in parts], CHUNKS)
    found = coverage.rechunk_files(delivered, 4).orderBy("start").collect()
    assert b"".join(bytes(r.content) for r in found) == b"0123456789abcde"

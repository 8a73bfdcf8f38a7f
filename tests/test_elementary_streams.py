"""Jobs over demultiplexed video on small made-up streams in every container, and on overlapping deliveries."""

import pytest

from reelwork.operators import codes, coverage, demux, elementary
from tests.test_pictures_and_raw_files import CHUNKS, chunks, code, header, picture

FILES = "file_id long, path string, file_name string, container string, video_pid int, track int"


def pts_bytes(pts: int) -> bytes:
    return bytes([0x21 | (pts >> 30 & 7) << 1, pts >> 22 & 255, (pts >> 15 & 127) << 1 | 1, pts >> 7 & 255, (pts & 127) << 1 | 1])


def pes(data: bytes, pts: int | None, stream: int = 0xE1) -> bytes:
    head = bytes([0x80, 0x80, 5]) + pts_bytes(pts) if pts is not None else bytes([0x80, 0, 0])
    return code(stream) + (len(head) + len(data)).to_bytes(2, "big") + head + data


def ts_packet(payload: bytes, starts: bool, pid: int = 0x21) -> bytes:
    return bytes([0x47, 0x40 * starts | pid >> 8, pid & 255, 0x30, 183 - len(payload)]) + bytes(183 - len(payload)) + payload


def pva_packet(data: bytes, pts: int | None) -> bytes:
    body = (b"" if pts is None else pts.to_bytes(4, "big")) + data
    return b"AV\x01\x00\x55" + bytes([0x10 * (pts is not None)]) + len(body).to_bytes(2, "big") + body


#: A header and a picture whose code two packets share, a packet without pictures, one with two, an empty one and one without a time.
PICTURE = picture(1, 0)
PACKETS = [(header(320) + b"\x00\x00", 100), (PICTURE[2:], None), (b"\x07" * 9, 200), (PICTURE * 2, 300), (b"", 400), (PICTURE, None)]
AT = [len(header(320)), *(len(header(320) + PICTURE) + 9 + k * len(PICTURE) for k in range(3))]


def container_files() -> dict[str, tuple[bytes, list[int]]]:
    """The packets in each container, and the offset of every packet."""
    cut = {
        "ts": [ts_packet(pes(data, pts) if pts is not None else data, pts is not None) for data, pts in PACKETS],
        "ps": [pes(data, pts) for data, pts in PACKETS],
        "pva": [pva_packet(data, pts) for data, pts in PACKETS],
    }
    return {kind: (b"".join(parts), [len(b"".join(parts[:k])) for k in range(len(parts))]) for kind, parts in cut.items()}


def catalog(spark, kinds: dict[str, str]):
    return spark.createDataFrame([(k, f"/in/{name}/", None, f" {kind.upper()}", 0x21, 1) for k, (name, kind) in enumerate(kinds.items())], FILES)


@pytest.mark.parametrize("size", [11, 5000])
def test_picture_time_index(spark, size):
    made = container_files()
    files = catalog(spark, {kind: kind for kind in made})
    found = elementary.picture_time_index(chunks(spark, {kind: body for kind, (body, _) in made.items()}, size), files).collect()
    wanted = set()
    for kind, (_, offsets) in made.items():
        wanted |= {(kind, at, k, offsets[p], pts) for k, (at, p, pts) in enumerate(zip(AT, (0, 3, 3, 5), (100, 300, None, 400)))}
    assert set(map(tuple, found)) == wanted and len(found) == len(wanted)


def test_media_inventory(spark):
    made = {kind: body for kind, (body, _) in container_files().items()}
    odd = {"bad": ts_packet(pes(header(320), 5, 0xBD), True), "gap.ts": made["ts"], "gap.m2v": header(352) + picture(1, 0, structure=1), "none": PICTURE, "es": header(352) + PICTURE}
    delivered = chunks(spark, made | odd, 188).where("not (file_name = 'gap.ts' and start = 188)")
    delivered = delivered.where("file_name <> 'gap.m2v'").union(spark.createDataFrame([("p", "gap.m2v", 50, bytearray(odd["gap.m2v"]), None)], CHUNKS))
    kinds = {"ts": "ts", "ps": "ps", "pva": "pva", "bad": "ts", "gap.ts": "ts", "gap.m2v": "es", "none": "es", "es": "es", "lost": "ps"}
    found = {r.name: (r.container, r.status, r.picture_width, r.pictures, r.seconds) for r in elementary.media_inventory(delivered, catalog(spark, kinds)).collect()}
    frame = 2 * 1_080_000 / 54_000_000
    packed = {kind: (kind, "ok", 320, 4, pytest.approx(4 * frame)) for kind in ("ts", "ps", "pva")}
    empty = (None, None, None)
    assert found == packed | {
        "bad": ("ts", "bad_stream", *empty), "gap.ts": ("ts", "gaps", *empty), "gap.m2v": ("es", "gaps", 352, 1, pytest.approx(frame / 2)),
        "none": ("es", "no_header", None, 1, None), "es": ("es", "ok", 352, 1, pytest.approx(frame)), "lost": ("ps", "no_bytes", *empty),
    }


def plain_cuts(start: int, body: bytes, block: int) -> list[tuple[int, bytes]]:
    at = [start + k for k in range(len(body)) if body[k : k + 4] == code(0xB3)]
    cuts = sorted({start} | {min(x for x in at if x // block == b) for b in {x // block for x in at}})
    return [(a, body[a - start : b - start]) for a, b in zip(cuts, [*cuts[1:], start + len(body)])]


@pytest.mark.parametrize("size", [1, 7, 997])
def test_decodable_chunks(spark, size):
    first = b"\x05" * 33 + (header(320) + PICTURE) * 6 + b"\x00\x00\x01"
    second = header(352) + b"\x09" * 150 + header(352)
    rows = [("p", "f", s + k, bytearray(b[k : k + size]), None) for s, b in ((10, first), (2000, second)) for k in range(0, len(b), size)]
    rows.append(("p", "other", 0, bytearray(header(320)), None))
    found = coverage.decodable_chunks(spark.createDataFrame(rows, CHUNKS), catalog(spark, {"f": "es", "other": "ts"}), 100).orderBy("start").collect()
    wanted = plain_cuts(10, first, 100) + plain_cuts(2000, second, 100)
    assert [(r.start, bytes(r.content)) for r in found] == wanted and len(wanted) > 5
    assert all(r.file_name == "f" and r.length == len(r.content) and r.at_header == (bytes(r.content[:4]) == code(0xB3)) for r in found)


def test_overlapping_deliveries_give_the_same_rows(spark):
    made = {kind: body for kind, (body, _) in container_files().items()}
    files = catalog(spark, {kind: kind for kind in made})
    plain = chunks(spark, made, 40)
    rows = [("p", n, k, bytearray(b[k : k + 70]), None) for n, b in made.items() for k in range(0, len(b), 40)]
    rows += [("p", n, 50, bytearray(b[50:60]), None) for n, b in made.items()]
    overlapping = spark.createDataFrame(rows, CHUNKS)
    for job in (codes.start_code_index, *(lambda c, f=f: f(c, files) for f in (demux.transport_packets, demux.demux_program_stream, demux.demux_pva))):
        one, other = (sorted(map(str, job(given).collect())) for given in (plain, overlapping))
        assert one == other and one

"""Container walks over chunked files: transport stream, program stream and PVA packets.

A container is parsed by a walk: at each position the parser either skips one
junk byte or consumes a whole packet whose size it reads from the header. The
walk is sequential inside a file, but files are cut into many chunks, and one
file may be huge. The walk is therefore run in three steps, none of which
gathers a file's bytes in one place:

1. Per chunk, in parallel: the position the walk lands on after every possible
   entry position is found for all entries at once with numpy pointer doubling.
   The result is a small transfer function (entry interval -> exit position and
   the last packet taken).
2. Per file, over one small row per chunk: the transfer functions are composed
   from offset 0 to find where the walk really enters each chunk and which
   packet (started earlier) is still running into it.
3. Per chunk, in parallel: the chunk is walked from its true entry and emits its
   packets and the pieces of packet data that lie inside it. Pieces of a packet
   that spans chunks meet by packet in one group, bounded by the packet size.

Byte layouts follow ISO/IEC 13818-1 (transport and program streams) and the
PVA container used by DVB recorders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.functions.slices import map_slices
from reelwork.operators.chunks import framed_chunks
from reelwork.operators.coverage import last_segment
from reelwork.operators.frames import join_bytes

TS_PACKET = 188
TS_SYNC = 0x47
PS_END = 0xB9
PS_PACK = 0xBA
END = np.int64(1) << np.int64(60)

def _pad(buf: np.ndarray, extra: int) -> np.ndarray:
    return np.concatenate([buf, np.zeros(extra, dtype=np.uint8)])


# ---------------------------------------------------------------------------
# per-container step functions, vectorised over every position of a chunk
# ---------------------------------------------------------------------------


def ts_steps(buf: np.ndarray, n: int, start: int, file_end: int) -> tuple[np.ndarray, np.ndarray]:
    """Next position and packet flag for positions 0..n-1 of `buf` (absolute next)."""
    pos = np.arange(n, dtype=np.int64) + start
    sync = buf[:n] == TS_SYNC
    fits = pos + TS_PACKET <= file_end
    nxt = np.where(sync, np.where(fits, pos + TS_PACKET, END), pos + 1)
    return nxt, sync & fits


def ps_steps(buf: np.ndarray, n: int, start: int, file_end: int) -> tuple[np.ndarray, np.ndarray]:
    b = _pad(buf, 16).astype(np.int64)
    pos = np.arange(n, dtype=np.int64) + start
    code = (b[:n] == 0) & (b[1 : n + 1] == 0) & (b[2 : n + 2] == 1) & (pos + 4 <= file_end)
    sid = b[3 : n + 3]
    length = (b[4 : n + 4] << 8) | b[5 : n + 5]
    b4 = b[4 : n + 4]
    b13 = b[13 : n + 13]
    pack = np.where((b4 & 0xC0) == 0x40, 14 + (b13 & 7), np.where((b4 & 0xF0) == 0x20, 12, 5))
    size = np.where(sid == PS_PACK, pack, np.where(sid < PS_END, 4, 6 + length))
    nxt = np.where(code, np.where(sid == PS_END, END, pos + size), pos + 1)
    return nxt, code


def pva_steps(buf: np.ndarray, n: int, start: int, file_end: int) -> tuple[np.ndarray, np.ndarray]:
    b = _pad(buf, 12).astype(np.int64)
    pos = np.arange(n, dtype=np.int64) + start
    magic = (b[:n] == 0x41) & (b[1 : n + 1] == 0x56)
    length = (b[6 : n + 6] << 8) | b[7 : n + 7]
    kind = b[2 : n + 2]
    head = np.where((kind == 1) & ((b[5 : n + 5] & 0x10) != 0), 12, 8)
    size = np.where(kind == 1, head + np.maximum(length + 8 - head, 0), 8 + length)
    whole_header = pos + 8 <= file_end
    nxt = np.where(magic, np.where(whole_header, pos + size, END), pos + 1)
    return nxt, magic & whole_header


STEPS: dict[str, Callable] = {"ts": ts_steps, "ps": ps_steps, "pva": pva_steps}
MAX_STEP = {"ts": TS_PACKET, "ps": 6 + 65535, "pva": 8 + 65535}


def transfer(nxt: np.ndarray, real: np.ndarray, start: int, n: int, entries: int) -> list[tuple[int, int, int, int]]:
    """Walk results for entry offsets 0..entries-1 as runs (entry_lo, exit, last, last_end).

    exit is the first landing outside the chunk, last the last packet taken inside
    it (-1 if none) and last_end where that packet ends. Pointer doubling: after
    round r, jump[p] is where 2**r steps from p land, clipped at the chunk end.
    """
    rel = nxt - start
    jump = np.where(rel < n, rel, n).astype(np.int64)
    exit_abs = np.where(rel >= n, nxt, -1)
    last = np.where(real, np.arange(n, dtype=np.int64), -1)
    for _ in range(int(np.ceil(np.log2(max(n, 2)))) + 1):
        inside = jump < n
        if not inside.any():
            break
        j = jump[inside]
        later_last = last[j]
        last[inside] = np.where(later_last >= 0, later_last, last[inside])
        exit_abs[inside] = exit_abs[j]
        jump[inside] = jump[j]
    m = min(entries, n)
    ex = exit_abs[:m]
    la = last[:m]
    la_abs = np.where(la >= 0, la + start, -1)
    le = np.where(la >= 0, nxt[np.maximum(la, 0)], -1)
    change = np.ones(m, dtype=bool)
    change[1:] = (ex[1:] != ex[:-1]) | (la_abs[1:] != la_abs[:-1]) | (le[1:] != le[:-1])
    idx = np.flatnonzero(change)
    return list(zip((idx + start).tolist(), ex[idx].tolist(), la_abs[idx].tolist(), le[idx].tolist()))


# ---------------------------------------------------------------------------
# step 1: transfer functions per chunk
# ---------------------------------------------------------------------------

TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("entry_lo", T.ArrayType(T.LongType())),
        T.StructField("exit", T.ArrayType(T.LongType())),
        T.StructField("last", T.ArrayType(T.LongType())),
        T.StructField("last_end", T.ArrayType(T.LongType())),
    ]
)


def _transfer_batches(container: str):
    steps = STEPS[container]
    max_step = MAX_STEP[container]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {f.name: [] for f in TRANSFER_SCHEMA}
            for row in pdf.itertuples(index=False):
                body = bytes(row.content)
                buf = np.frombuffer(body + bytes(row.ahead or b""), dtype=np.uint8)
                n = len(body)
                start = int(row.start)
                nxt, real = steps(buf, n, start, int(row.file_end))
                runs = transfer(nxt, real, start, n, max_step)
                out["file_name"].append(row.file_name)
                out["start"].append(start)
                out["end"].append(start + n)
                out["entry_lo"].append([r[0] for r in runs])
                out["exit"].append([r[1] for r in runs])
                out["last"].append([r[2] for r in runs])
                out["last_end"].append([r[3] for r in runs])
            yield pd.DataFrame(out)

    return run


# ---------------------------------------------------------------------------
# step 2: compose per file over chunk rows
# ---------------------------------------------------------------------------

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("entry", T.LongType()),
        T.StructField("carry", T.LongType()),
        T.StructField("carry_end", T.LongType()),
    ]
)


def _compose(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk the chunk transfer functions of one file in offset order.

    Only one small row per chunk is held here (interval starts and exits), never bytes.
    `carry` is the last packet started before the chunk, `carry_end` its end.
    """
    pdf = pdf.sort_values("start")
    pos = 0
    last = -1
    last_end = 0
    rows = []
    for row in pdf.itertuples(index=False):
        start, end = int(row.start), int(row.end)
        rows.append((row.file_name, start, pos, last, last_end))
        if pos >= END or pos >= end:
            continue
        los = np.asarray(row.entry_lo, dtype=np.int64)
        i = int(np.searchsorted(los, pos, side="right")) - 1
        exit_pos, chunk_last = int(row.exit[i]), int(row.last[i])
        if chunk_last >= 0:
            last = chunk_last
            last_end = min(int(row.last_end[i]), int(END))
        pos = exit_pos
    return pd.DataFrame(rows, columns=[f.name for f in ENTRY_SCHEMA])


# ---------------------------------------------------------------------------
# step 3: walk each chunk from its entry
# ---------------------------------------------------------------------------

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("rec", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("chunk_start", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("junk", T.LongType()),
        T.StructField("data_lo", T.LongType()),
        T.StructField("data_hi", T.LongType()),
        T.StructField("head", T.BinaryType()),
        T.StructField("piece_lo", T.LongType()),
        T.StructField("piece", T.BinaryType()),
    ]
)

HEAD_BYTES = 40


def ts_data(buf: np.ndarray, p: int) -> tuple[int, int]:
    """Payload range of the transport packet at relative p (lo, hi) or (0, 0) when there is none."""
    b3 = int(buf[p + 3])
    if not b3 & 0x10:
        return 0, 0
    lo = 4
    if b3 & 0x20:
        lo = 5 + int(buf[p + 4])
        if lo > TS_PACKET:
            return 0, 0
    return lo, TS_PACKET


def ps_data(buf: np.ndarray, p: int, wanted: Callable[[int], bool]) -> tuple[int, int]:
    """Data range (relative to p) of a wanted program-stream PES packet at p."""
    sid = int(buf[p + 3])
    if not wanted(sid):
        return 0, 0
    length = (int(buf[p + 4]) << 8) | int(buf[p + 5])
    if (int(buf[p + 6]) & 0xC0) == 0x80:
        h = 9 + int(buf[p + 8])
    else:
        h = 7
        while h < 24 and int(buf[p + h - 1]) == 0xFF:
            h += 1
        if (int(buf[p + h - 1]) & 0xC0) == 0x40:
            h += 2
        nib = int(buf[p + h - 1]) >> 4
        if nib == 2:
            h += 4
        elif nib == 3:
            h += 9
    return h, 6 + length


def pva_data(buf: np.ndarray, p: int) -> tuple[int, int]:
    if int(buf[p + 2]) != 1:
        return 0, 0
    length = (int(buf[p + 6]) << 8) | int(buf[p + 7])
    h = 12 if int(buf[p + 5]) & 0x10 else 8
    return h, h + max(length + 8 - h, 0)


def _wanted(track) -> Callable[[int], bool]:
    """Stream ids kept as video data: one track 0xE0 + track, or every 0xE0-0xEF."""
    if track is None or pd.isna(track):
        return lambda sid: 0xE0 <= sid <= 0xEF
    wanted_id = 0xE0 + int(track)
    return lambda sid: sid == wanted_id


def _walk_batches(container: str):
    steps = STEPS[container]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {f.name: [] for f in PACKET_SCHEMA}
            for row in pdf.itertuples(index=False):
                entry = int(row.entry)
                body = bytes(row.content)
                n = len(body)
                start = int(row.start)
                end = start + n
                if entry >= END or entry >= end:
                    continue
                raw = body + bytes(row.ahead or b"")
                buf = _pad(np.frombuffer(raw, dtype=np.uint8), 64)
                file_end = int(row.file_end)
                wanted = _wanted(getattr(row, "track", None)) if container == "ps" else None
                nxt, real = steps(buf, n, start, file_end)
                pos = entry
                real_end = int(row.carry_end)
                while pos < end:
                    r = pos - start
                    step_end = int(nxt[r])
                    if real[r]:
                        size = step_end - pos if step_end < END else 4
                        if container == "ts":
                            dlo, dhi = ts_data(buf, r)
                        elif container == "ps":
                            dlo, dhi = ps_data(buf, r, wanted)
                        else:
                            dlo, dhi = pva_data(buf, r)
                        has_data = dhi > 0
                        a_lo, a_hi = pos + dlo, min(pos + dhi, file_end)
                        own_hi = a_hi if container == "ts" else min(a_hi, end)
                        values = (
                            "packet",
                            row.file_name,
                            start,
                            pos,
                            int(buf[r + 3]) if container == "ps" else int(buf[r + 2]),
                            size,
                            pos - real_end,
                            a_lo if has_data else None,
                            a_hi if has_data else None,
                            raw[r : r + HEAD_BYTES],
                            a_lo if has_data else None,
                            raw[a_lo - start : max(own_hi, a_lo) - start] if has_data else None,
                        )
                        for k, v in zip(out, values):
                            out[k].append(v)
                        real_end = step_end if step_end < END else pos + size
                    if step_end >= END:
                        break
                    pos = step_end
            yield pd.DataFrame(out)

    return run


CARRY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("piece_lo", T.LongType()),
        T.StructField("piece", T.BinaryType()),
    ]
)


def _carried_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The part of an earlier chunk's packet data that lies inside this chunk."""
    for pdf in batches:
        out = {f.name: [] for f in CARRY_SCHEMA}
        for row in pdf.itertuples(index=False):
            body = bytes(row.content)
            start = int(row.start)
            lo = max(int(row.carry_lo), start)
            hi = min(int(row.carry_hi), start + len(body))
            if hi > lo:
                out["file_name"].append(row.file_name)
                out["offset"].append(int(row.carry))
                out["piece_lo"].append(lo)
                out["piece"].append(body[lo - start : hi - start])
        yield pd.DataFrame(out)


def walk_container(framed: DataFrame, container: str) -> tuple[DataFrame, DataFrame]:
    """(packets of complete files, carried data pieces) for one container kind.

    `framed` holds latest chunks with layout and, for program streams, an optional
    `track` column choosing the wanted video stream id.
    """
    extra = ("track",) if "track" in framed.columns else ()
    base = framed.where("file_complete").select("file_name", "start", "content", "ahead", "file_end", *extra)
    transfers = map_slices(base, _transfer_batches(container), TRANSFER_SCHEMA)
    entries = transfers.groupBy("file_name").applyInPandas(_compose, ENTRY_SCHEMA)
    walk_in = base.join(entries, ["file_name", "start"])
    packets = map_slices(walk_in, _walk_batches(container), PACKET_SCHEMA)
    if container == "ts":
        return packets, packets.sparkSession.createDataFrame([], CARRY_SCHEMA)
    ranges = packets.where(F.col("data_lo").isNotNull()).select(
        "file_name", F.col("offset").alias("carry"), F.col("data_lo").alias("carry_lo"), F.col("data_hi").alias("carry_hi")
    )
    spans = entries.where(F.col("carry") >= 0).select("file_name", "start", "carry").join(ranges, ["file_name", "carry"])
    carried = map_slices(base.join(spans, ["file_name", "start"]), _carried_pieces, CARRY_SCHEMA)
    return packets, carried


def assemble_data(packets: DataFrame, carried: DataFrame) -> DataFrame:
    """Data bytes per packet: its own piece plus pieces carried into later chunks, in offset order."""
    own = packets.where(F.col("piece").isNotNull()).select("file_name", "offset", "piece_lo", "piece")
    parts = own.unionByName(carried)
    grouped = parts.groupBy("file_name", "offset").agg(
        F.array_sort(F.collect_list(F.struct("piece_lo", "piece"))).alias("p")
    )
    return grouped.select("file_name", "offset", join_bytes(F.col("p.piece")).alias("data"))


# ---------------------------------------------------------------------------
# catalog selection
# ---------------------------------------------------------------------------


def files_of(files: DataFrame, container: str) -> DataFrame:
    """Catalog rows of one container kind, keyed by catalog name."""
    return files.where(F.lower(F.trim(F.col("container"))) == container).select(
        F.coalesce(F.col("file_name"), last_segment(F.col("path"))).alias("file_name"), "video_pid", "track", "file_id"
    ).groupBy("file_name").agg(F.min(F.struct("file_id", "video_pid", "track")).alias("c")).select(
        "file_name", "c.video_pid", "c.track"
    )


def container_chunks(chunks: DataFrame, files: DataFrame, container: str) -> DataFrame:
    """Latest chunks with layout of the catalogued files of one container kind."""
    return framed_chunks(chunks.join(files_of(files, container), "file_name", "left_semi"))


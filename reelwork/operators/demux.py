"""Demultiplexing jobs on top of the container walks: packet tables, PES time stamps, elementary streams.

Per-file running state (whether the last PES start of a pid was valid, bytes
output so far) is carried in two levels: inside a chunk by a window over that
chunk's packets, across chunks by a window over one summary row per chunk.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.functions.binary import be_uint, byte_at
from reelwork.operators.containers import (
    assemble_data,
    container_chunks,
    files_of,
    walk_container,
)
from reelwork.operators.scan import exclusive_scan
from reelwork.operators.syntax import with_previous

MAX_PTS_STEP = 90_000
VIDEO_IDS = (0xE0, 0xEF)


# ---------------------------------------------------------------------------
# two-level running state over (file_name, chunk_start, offset)
# ---------------------------------------------------------------------------


def carry_last(rows: DataFrame, value: str, out: str) -> DataFrame:
    """`out` = last non-null `value` strictly before each row in (file, offset) order."""
    in_chunk = Window.partitionBy("file_name", "chunk_start").orderBy("offset")
    local = F.last(value, ignorenulls=True).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    per_chunk = rows.groupBy("file_name", "chunk_start").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col("offset"))).alias("_chunk_last")
    )
    carried = exclusive_scan(per_chunk, ["file_name"], "chunk_start", "_chunk_last", "last", "_carried").select(
        "file_name", "chunk_start", "_carried"
    )
    joined = rows.withColumn("_local", local).join(carried, ["file_name", "chunk_start"], "left")
    return joined.withColumn(out, F.coalesce("_local", "_carried")).drop("_local", "_carried")


def bytes_before(rows: DataFrame, size: str, out: str) -> DataFrame:
    """`out` = sum of `size` over the rows before each row in (file, offset) order."""
    in_chunk = Window.partitionBy("file_name", "chunk_start").orderBy("offset")
    local = F.coalesce(F.sum(size).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per_chunk = rows.groupBy("file_name", "chunk_start").agg(F.sum(size).alias("_t"))
    carried = exclusive_scan(per_chunk, ["file_name"], "chunk_start", "_t", "sum", "_sum").select(
        "file_name", "chunk_start", F.coalesce("_sum", F.lit(0)).alias("_before")
    )
    joined = rows.withColumn("_local", local).join(carried, ["file_name", "chunk_start"])
    return joined.withColumn(out, (F.col("_before") + F.col("_local")).cast("bigint")).drop("_local", "_before")


# ---------------------------------------------------------------------------
# transport streams
# ---------------------------------------------------------------------------


def _ts_fields(head: Column) -> dict[str, Column]:
    b1, b2, b3 = byte_at(head, 1), byte_at(head, 2), byte_at(head, 3)
    return {
        "pid": F.shiftleft(b1, 8).bitwiseOR(b2).bitwiseAND(F.lit(0x1FFF)),
        "payload_start": b1.bitwiseAND(F.lit(0x40)) != 0,
        "has_adaptation": b3.bitwiseAND(F.lit(0x20)) != 0,
        "has_payload": b3.bitwiseAND(F.lit(0x10)) != 0,
        "cc": b3.bitwiseAND(F.lit(15)),
    }


def ts_packet_rows(chunks: DataFrame, files: DataFrame) -> DataFrame:
    framed = container_chunks(chunks, files, "ts")
    packets, _ = walk_container(framed, "ts")
    fields = _ts_fields(F.col("head"))
    return packets.select(
        "file_name",
        "chunk_start",
        "offset",
        *[c.alias(n) for n, c in fields.items()],
        F.col("junk").cast("int").alias("skipped"),
        F.col("piece").alias("payload"),
    )


def transport_packets(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Every 188-byte packet of complete transport-stream files with its header fields."""
    return ts_packet_rows(chunks, files).drop("chunk_start")


def transport_pid_inventory(chunks: DataFrame, files: DataFrame) -> DataFrame:
    packets = ts_packet_rows(chunks, files)
    inv = packets.groupBy("file_name", "pid").agg(
        F.count("*").alias("packets"),
        F.count_if("payload_start").alias("starts"),
        F.count_if("has_adaptation").alias("adaptation"),
        F.count_if(F.col("payload").isNull()).alias("no_payload"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.sum("skipped").cast("bigint").alias("skipped"),
    )
    pids = files_of(files, "ts").select("file_name", "video_pid")
    return inv.join(pids, "file_name", "left").select(
        "file_name", "pid", "packets", "starts", "adaptation", "no_payload", "payload_bytes", "skipped",
        F.coalesce(F.col("pid") == F.col("video_pid"), F.lit(False)).alias("is_video_pid"),
    )


def _pes_video_start(data: Column) -> Column:
    return (F.substring(data, 1, 3) == F.unhex(F.lit("000001"))) & byte_at(data, 3).between(*VIDEO_IDS)


def transport_video(chunks: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(packets of each file's video pid that belong to its stream, files with a bad stream id).

    Packets have their data, empty where a header fills the packet, its position `es_offset` in the
    stream, and the `pts` of a header that begins in them.
    """
    packets = ts_packet_rows(chunks, files)
    pids = files_of(files, "ts").select("file_name", "video_pid")
    video = packets.join(pids, "file_name").where(
        (F.col("pid") == F.col("video_pid")) & F.col("payload").isNotNull()
    )
    prefixed = F.substring("payload", 1, 3) == F.unhex(F.lit("000001"))
    status = F.when(~F.col("payload_start"), F.lit(None).cast("string")).when(
        _pes_video_start(F.col("payload")), "ok"
    ).when(prefixed, "bad_id").otherwise("no_start")
    marked = carry_last(video.withColumn("status", status), "status", "prev_status")
    strip = (byte_at("payload", 8) + 9).cast("int")
    data = F.when(F.col("status") == "ok", F.substring("payload", strip + 1, F.lit(1 << 20))).when(
        F.col("status").isNull() & (F.col("prev_status") == "ok"), F.col("payload")
    )
    contributed = marked.withColumn("data", data).where(F.col("data").isNotNull())
    bad = marked.where(F.col("status") == "bad_id").select("file_name").distinct()
    good = contributed.join(bad, "file_name", "left_anti").withColumn("_n", F.octet_length("data"))
    out = bytes_before(good, "_n", "es_offset")
    pts = pes_stamp_udf(F.when(F.col("status") == "ok", F.substring("payload", 1, 40)))["pts"]
    return out.select("file_name", "offset", pts.alias("pts"), "es_offset", "data"), bad


def demux_transport_stream_with_quarantine(chunks: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ordered elementary-stream pieces of each file's video pid, files with a bad stream id)."""
    packets, bad = transport_video(chunks, files)
    return packets.where(F.octet_length("data") > 0).select("file_name", "offset", "es_offset", "data"), bad


def demux_transport_stream(chunks: DataFrame, files: DataFrame) -> DataFrame:
    return demux_transport_stream_with_quarantine(chunks, files)[0]


# ---------------------------------------------------------------------------
# program streams and PVA
# ---------------------------------------------------------------------------


def _ps_framed(chunks: DataFrame, files: DataFrame, all_video: bool) -> DataFrame:
    framed = container_chunks(chunks, files, "ps")
    if all_video:
        return framed.withColumn("track", F.lit(None).cast("int"))
    return framed.join(files_of(files, "ps").select("file_name", "track"), "file_name", "left")


def program_stream_packets(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Every walk step of complete program-stream files that finds a start code."""
    packets, _ = walk_container(_ps_framed(chunks, files, True), "ps")
    b4 = byte_at("head", 4)
    code = F.col("code")
    kind = (
        F.when(code == 0xB9, "end")
        .when((code == 0xBA) & (b4.bitwiseAND(F.lit(0xC0)) == 0x40), "pack2")
        .when((code == 0xBA) & (b4.bitwiseAND(F.lit(0xF0)) == 0x20), "pack1")
        .when(code == 0xBA, "pack_odd")
        .when(code.between(*VIDEO_IDS), "video")
        .when(code < 0xB9, "other_low")
        .otherwise("skipped")
    )
    return packets.select(
        "file_name", "offset", "code", kind.alias("kind"), F.col("size").cast("int").alias("size"), F.col("junk").alias("junk")
    )


def program_video(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Packets of each complete program-stream file's wanted video track, with their data (may be empty), its position and the header's PTS."""
    framed = _ps_framed(chunks, files, False)
    packets, carried = walk_container(framed, "ps")
    wanted = packets.where(F.col("data_lo").isNotNull())
    data = assemble_data(wanted, carried)
    rows = wanted.select("file_name", "chunk_start", "offset", "head").join(data, ["file_name", "offset"])
    rows = bytes_before(rows.withColumn("_n", F.octet_length("data")), "_n", "es_offset")
    return rows.select("file_name", "offset", pes_stamp_udf("head")["pts"].alias("pts"), "es_offset", "data")


def demux_program_stream(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Ordered payloads of each complete program-stream file's wanted video track."""
    return program_video(chunks, files).where(F.octet_length("data") > 0).select("file_name", "offset", "es_offset", "data")


def demux_pva(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Ordered video payloads of each complete PVA file with their time stamps."""
    framed = container_chunks(chunks, files, "pva")
    packets, carried = walk_container(framed, "pva")
    video = packets.where(F.col("code") == 1)
    data = assemble_data(video, carried)
    flags = byte_at("head", 5)
    pts = F.when(flags.bitwiseAND(F.lit(0x10)) != 0, be_uint("head", 8, 4))
    rows = video.select("file_name", "chunk_start", "offset", pts.alias("pts")).join(data, ["file_name", "offset"], "left")
    rows = rows.withColumn("data", F.coalesce("data", F.lit(b"").cast("binary"))).withColumn("_n", F.octet_length("data"))
    return bytes_before(rows, "_n", "es_offset").select("file_name", "offset", "pts", "es_offset", "data")


# ---------------------------------------------------------------------------
# PES time stamps
# ---------------------------------------------------------------------------


def _stamp(b: bytes, i: int) -> int | None:
    if i + 5 > len(b):
        return None
    t = b[i : i + 5]
    v = ((t[0] >> 1) & 7) << 30 | t[1] << 22 | (t[2] >> 1) << 15 | t[3] << 7 | t[4] >> 1
    return v & 0xFFFFFFFF


def pes_stamps(head: bytes) -> tuple[int | None, int | None]:
    """(pts, dts) of a PES header in MPEG-2 or MPEG-1 form; dts = pts when absent."""
    b = bytes(head)
    if len(b) < 9:
        return None, None
    if b[6] & 0xC0 == 0x80:
        if not b[7] & 0x80:
            return None, None
        pts = _stamp(b, 9)
        dts = _stamp(b, 14) if b[7] & 0x40 else pts
        return pts, dts
    i = 6
    while i < len(b) and b[i] == 0xFF and i < 23:
        i += 1
    if i < len(b) and b[i] & 0xC0 == 0x40:
        i += 2
    if i >= len(b):
        return None, None
    nib = b[i] >> 4
    if nib == 2:
        pts = _stamp(b, i)
        return pts, pts
    if nib == 3:
        return _stamp(b, i), _stamp(b, i + 5)
    return None, None


@F.pandas_udf(T.StructType([T.StructField("pts", T.LongType()), T.StructField("dts", T.LongType())]))
def pes_stamp_udf(heads: pd.Series) -> pd.DataFrame:
    pairs = [pes_stamps(h) if h is not None else (None, None) for h in heads]
    return pd.DataFrame(
        {"pts": pd.array([p for p, _ in pairs], dtype="Int64"), "dts": pd.array([d for _, d in pairs], dtype="Int64")}
    )


def pes_headers(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """PES headers of video packets: program-stream video packets and transport payload starts."""
    ps_packets, _ = walk_container(_ps_framed(chunks, files, True), "ps")
    ps = ps_packets.where(F.col("code").between(*VIDEO_IDS)).select(
        "file_name", "chunk_start", "offset", F.col("code").alias("stream_id"), "head"
    )
    ts = ts_packet_rows(chunks, files).join(files_of(files, "ts").select("file_name", "video_pid"), "file_name")
    ts = ts.where(
        F.col("payload_start") & (F.col("pid") == F.col("video_pid")) & F.col("payload").isNotNull() & _pes_video_start(F.col("payload"))
    ).select(
        "file_name",
        "chunk_start",
        (F.col("offset") + 188 - F.octet_length("payload")).alias("offset"),
        byte_at("payload", 3).alias("stream_id"),
        F.substring("payload", 1, 40).alias("head"),
    )
    return ps.unionByName(ts)


def pes_rows(chunks: DataFrame, files: DataFrame) -> DataFrame:
    heads = pes_headers(chunks, files).withColumn("_s", pes_stamp_udf(F.col("head")))
    return heads.where(F.col("_s.pts").isNotNull()).select(
        "file_name", "chunk_start", "offset", "stream_id", F.col("_s.pts").alias("pts"), F.col("_s.dts").alias("dts")
    )


def pes_timestamps(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """PTS and DTS of every video PES header with a PTS."""
    return pes_rows(chunks, files).drop("chunk_start")


def pts_discontinuities(chunks: DataFrame, files: DataFrame, max_step: int = MAX_PTS_STEP) -> DataFrame:
    """PES headers whose PTS goes backwards or jumps more than `max_step` ticks."""
    rows = with_previous(pes_rows(chunks, files), ["offset", "pts"])
    delta = F.col("pts") - F.col("prev_pts")
    return rows.where(F.col("prev_pts").isNotNull() & ((delta < 0) | (delta > max_step))).select(
        "file_name", "offset", F.col("prev_offset"), "pts", delta.alias("delta")
    )

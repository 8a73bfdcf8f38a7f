"""Chunk table operators: latest delivery per byte range, contiguous runs, read-ahead.

A raw file arrives as byte-range chunks `(path, file_name, start, length, content)`.
Deliveries may repeat, be redelivered later with changed bytes, or be missing.

Scale design: byte content is shuffled exactly once, by `(file_name, start)`,
to keep the latest delivery. Every per-file sequential question (which chunk
follows which, where a contiguous run begins and ends, what the first bytes
of the next chunk are) is answered over one small metadata row per chunk,
never over the bytes themselves; the bytes are then processed chunk by chunk
in parallel with a short read-ahead taken from the successor's head.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.functions.slices import map_slices
from reelwork.operators.scan import exclusive_scan, exclusive_scans, materialize

CHUNK_KEY = ["file_name", "start"]

# Read-ahead large enough for any header a chunk-local parser needs to finish:
# a whole 188-byte transport packet, a pack header with stuffing, a PES header.
DEFAULT_AHEAD = 256


def split_null_keys(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows usable as deliveries, and rows with a null file_name, start or content."""
    ok = F.col("file_name").isNotNull() & F.col("start").isNotNull() & F.col("content").isNotNull()
    return chunks.where(ok), chunks.where(~ok)


def latest_chunks(chunks: DataFrame) -> DataFrame:
    """One row per (file_name, start): the latest received_at wins, ties by greater content.

    The content is compared as unsigned bytes, so the choice does not depend on
    arrival order or partitioning. `length` is the delivered content length.
    """
    valid, _ = split_null_keys(chunks)
    winner = F.max(F.struct("received_at", "content", "path")).alias("w")
    return valid.groupBy(*CHUNK_KEY).agg(winner).select(
        "file_name",
        "start",
        F.col("w.path").alias("path"),
        F.octet_length("w.content").cast("bigint").alias("length"),
        F.col("w.content").alias("content"),
        F.col("w.received_at").alias("received_at"),
    )


def latest_lengths(chunks: DataFrame) -> DataFrame:
    """(file_name, start, length) of the latest deliveries; content is measured at the scan and never shuffled.

    Deliveries of one range at one time are copies of each other, so any of them tells the length.
    """
    valid, _ = split_null_keys(chunks)
    sized = valid.select(*CHUNK_KEY, "received_at", F.octet_length("content").cast("bigint").alias("length"))
    return sized.groupBy(*CHUNK_KEY).agg(F.max(F.struct("received_at", "length")).alias("w")).select(*CHUNK_KEY, "w.length")


def read_ahead(meta: DataFrame, ahead_bytes: int = DEFAULT_AHEAD) -> DataFrame:
    """Up to `ahead_bytes` bytes that follow each chunk without a missing range, however short the chunks are.

    `meta` has (file_name, start, end, head), head being the first `ahead_bytes` bytes.
    A chunk needs the heads of those that start in the `ahead_bytes` bytes after its end;
    both sides meet in blocks of that many offsets, so this is an equi-join of metadata.
    Heads are appended while each begins exactly where the bytes so far end.
    """
    first, last = (F.floor((F.col("end") + k) / ahead_bytes) for k in (0, ahead_bytes - 1))
    wants = meta.select("file_name", F.col("start").alias("_of"), F.col("end").alias("_from"), F.explode(F.array_distinct(F.array(first, last))).alias("_block"))
    gives = meta.where(F.col("end") > F.col("start")).select(
        "file_name", F.floor(F.col("start") / ahead_bytes).alias("_block"), F.struct("start", "end", "head").alias("_next")
    )
    near = F.col("_next.start").between(F.col("_from"), F.col("_from") + (ahead_bytes - 1))
    found = wants.join(gives, ["file_name", "_block"]).where(near)
    parts = found.groupBy("file_name", F.col("_of").alias("start")).agg(F.first("_from").alias("_from"), F.array_sort(F.collect_list("_next")).alias("_parts"))
    init = F.struct(F.col("_from").alias("pos"), F.lit(b"").cast("binary").alias("buf"))

    def append(acc, part):
        joined = F.struct(part["end"].alias("pos"), F.concat(acc["buf"], part["head"]).alias("buf"))
        return F.when(part["start"] == acc["pos"], joined).otherwise(acc)

    ahead = F.aggregate("_parts", init, append, lambda acc: F.substring(acc["buf"], 1, ahead_bytes))
    return meta.select(*CHUNK_KEY).join(parts.select(*CHUNK_KEY, ahead.alias("ahead")), CHUNK_KEY, "left").select(*CHUNK_KEY, F.coalesce("ahead", F.lit(b"").cast("binary")).alias("ahead"))


def chunk_layout(kept: DataFrame, ahead_bytes: int = DEFAULT_AHEAD) -> DataFrame:
    """Metadata per kept chunk: contiguous run, run bounds, file completeness, read-ahead bytes.

    Columns: file_name, start, end, run_id (start of the chunk's contiguous run),
    run_start, run_end, file_end, file_complete (one run from offset 0), covered_to (the
    largest end of an earlier chunk of the file, null for its first one), ahead (up
    to `ahead_bytes` bytes that follow the chunk without a missing range).

    Ordered questions use the two-level scan, and run and file bounds are plain
    aggregates, so a file holding many chunks is not handled by one task.
    """
    meta = materialize(
        kept.select(
            "file_name",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
            F.substring("content", 1, ahead_bytes).alias("head"),
        )
    )
    spans = meta.select("file_name", "start", "end")
    spans = exclusive_scans(spans, ["file_name"], "start", [("end", "max", "_prev_end")])
    opens = F.col("_prev_end").isNull() | (F.col("start") > F.col("_prev_end"))
    spans = spans.withColumn("_opens", opens)
    spans = exclusive_scan(spans, ["file_name"], "start", F.when(F.col("_opens"), F.col("start")), "last", "_run_before")
    spans = spans.withColumn("run_id", F.when(F.col("_opens"), F.col("start")).otherwise(F.col("_run_before")))
    spans = materialize(spans.select("file_name", "start", "end", "_opens", "run_id", F.col("_prev_end").alias("covered_to")))
    runs = spans.groupBy("file_name", "run_id").agg(F.min("start").alias("run_start"), F.max("end").alias("run_end"))
    files = spans.groupBy("file_name").agg(
        F.max("end").alias("file_end"),
        ((F.count_if("_opens") == 1) & (F.min("start") == 0)).alias("file_complete"),
    )
    ahead = read_ahead(meta, ahead_bytes)
    return materialize(
        spans.join(runs, ["file_name", "run_id"])
        .join(files, "file_name")
        .join(ahead, CHUNK_KEY)
        .select("file_name", "start", "end", "run_id", "run_start", "run_end", "file_end", "file_complete", "covered_to", "ahead")
    )


def without_overlaps(kept: DataFrame, layout: DataFrame) -> DataFrame:
    """The kept chunks without the bytes that an earlier chunk of the file holds too."""
    cut = F.greatest(F.col("covered_to") - F.col("start"), F.lit(0))
    rows = kept.join(layout.select(*CHUNK_KEY, "covered_to"), CHUNK_KEY).withColumn("_cut", F.coalesce(cut, F.lit(0)).cast("int"))
    rows = rows.where((F.col("_cut") < F.col("length")) | (F.col("_cut") == 0))
    changed = {"start": F.col("start") + F.col("_cut"), "length": F.col("length") - F.col("_cut"), "content": F.substring("content", F.col("_cut") + 1, F.octet_length("content"))}
    return rows.withColumns(changed).select(*kept.columns)


def framed_chunks(chunks: DataFrame, ahead_bytes: int = DEFAULT_AHEAD) -> DataFrame:
    """Latest chunks joined with their layout (run bounds and read-ahead).

    Where chunks overlap, the bytes of the one that starts first count, and the other one
    begins where it ends. So every byte of a file is in one chunk.
    """
    kept = latest_chunks(chunks)
    layout = chunk_layout(kept, ahead_bytes)
    if not layout.where("covered_to > start").isEmpty():
        kept = without_overlaps(kept, layout)
        layout = chunk_layout(kept, ahead_bytes)
    return kept.join(layout, CHUNK_KEY)


def code_positions(buf: np.ndarray, limit: int) -> np.ndarray:
    """Positions p < limit with buf[p:p+3] == 00 00 01 and a fourth byte present."""
    n = buf.shape[0]
    if n < 4 or limit <= 0:
        return np.empty(0, dtype=np.int64)
    top = min(limit, n - 3)
    hit = (buf[: top] == 0) & (buf[1 : top + 1] == 0) & (buf[2 : top + 2] == 1)
    return np.flatnonzero(hit).astype(np.int64)


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("first_code", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("last_byte", T.IntegerType()),
        T.StructField("next_byte", T.IntegerType()),
    ]
)


def _code_summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per chunk: file offsets of its first and last start code, the last one's code byte and the byte after it."""
    for pdf in batches:
        rows = []
        for row in pdf.itertuples(index=False):
            start = int(row.start)
            buf = np.frombuffer(row.content + (row.ahead or b""), dtype=np.uint8)
            pos = code_positions(buf, len(row.content))
            found = (None,) * 4
            if pos.size:
                p = int(pos[-1])
                found = (start + int(pos[0]), start + p, int(buf[p + 3]), int(buf[p + 4]) if p + 4 < buf.shape[0] else None)
            rows.append((row.file_name, start, int(row.run_id), *found))
        yield pd.DataFrame(rows, columns=_SUMMARY_SCHEMA.names, dtype=object)


def with_code_context(framed: DataFrame) -> DataFrame:
    """Add per-chunk start-code context computed over chunk metadata only.

    first_code: file offset of the chunk's first code; next_code_after: first code
    of a later chunk of the same run; carry_offset / carry_code / carry_next: the
    last code of an earlier chunk of the run (its offset, code byte and the byte
    after it), i.e. the section the chunk's first bytes belong to.
    """
    summary = map_slices(framed.select(*CHUNK_KEY, "run_id", "content", "ahead"), _code_summaries, _SUMMARY_SCHEMA)
    last = F.struct(F.col("last_offset").alias("offset"), F.col("last_byte").alias("code"), "next_byte")
    meta = summary.select(*CHUNK_KEY, "run_id", "first_code", F.when(F.col("last_offset").isNotNull(), last).alias("last_code"))
    ctx = exclusive_scans(
        materialize(meta), ["file_name", "run_id"], "start", [("first_code", "next", "next_code_after"), ("last_code", "last", "_carry")]
    ).select(
        "file_name",
        "start",
        "first_code",
        "next_code_after",
        F.col("_carry.offset").alias("carry_offset"),
        F.col("_carry.code").alias("carry_code"),
        F.col("_carry.next_byte").alias("carry_next"),
    )
    return framed.join(ctx, CHUNK_KEY)

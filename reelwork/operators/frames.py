"""Operators over decoder display events: sampling, byte budget, blobs, slices, duplicates.

Input rows are display events `(file_name, chunk_start, display_no, offset,
state, payload)`. Events are hash-partitioned once by chunk; the dedupe, the
per-chunk windows and the per-chunk fold below all reuse that partitioning, so
payload bytes cross the network once. A chunk's events are bounded by what
one chunk decodes to, so per-chunk windows are safe even for a hot file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwork.operators.ranking import first_k

CHUNK = ["file_name", "chunk_start"]
EVENT_KEY = ["file_name", "chunk_start", "display_no"]

# Decoder defaults: first kept display event, sampling step, per-chunk output budget.
WARMUP = 4
EVERY = 5
OUTPUT_BUDGET = 320_000 * 808
CHUNK_DIVISOR = 64 * 1024 * 1024


def by_chunk(frames: DataFrame) -> DataFrame:
    """Hash-partition events by chunk so later per-chunk steps need no new shuffle."""
    return frames.repartition(*CHUNK)


def distinct_events(frames: DataFrame) -> DataFrame:
    """Collapse repeated rows of a display event (same file, chunk and display_no)."""
    return by_chunk(frames).dropDuplicates(EVENT_KEY)


def repeated_event_keys(frames: DataFrame) -> DataFrame:
    """Event keys delivered more than once, with their row counts."""
    return frames.groupBy(*EVENT_KEY).agg(F.count("*").alias("rows")).where("rows > 1")


def sample_frames(events: DataFrame, every: int = EVERY, warmup: int = WARMUP) -> DataFrame:
    """Skip warm-up events and keep every `every`-th display event (0 keeps all).

    Kept events are ranked per chunk by display_no from 0; frame_label = rank x every
    (rank when every = 0); decoder_frame = display_no.
    """
    keep = F.col("display_no") >= warmup
    if every > 0:
        keep = keep & (F.col("display_no") % every == 0)
    rank = F.row_number().over(Window.partitionBy(*CHUNK).orderBy("display_no")) - 1
    step = every if every > 0 else 1
    return events.where(keep).select(
        "file_name",
        "chunk_start",
        F.col("display_no").alias("decoder_frame"),
        (rank * step).cast("bigint").alias("frame_label"),
        "state",
        "payload",
    )


def frame_sampling(frames: DataFrame, every: int = EVERY, warmup: int = WARMUP) -> DataFrame:
    return sample_frames(distinct_events(frames), every, warmup)


def admit_in_order(df: DataFrame, order_col: str, size_col: str, cap: int) -> DataFrame:
    """Greedy byte-budget admission per chunk in `order_col` order.

    A row is admitted iff cap > (bytes admitted so far) + size; a refused row adds
    nothing, so a later smaller one may still fit. Adds `admitted` and `end_offset`
    (admitted bytes after the row, null if refused). The fold runs over the sizes of
    the chunk's earlier rows only, so no payload is copied.
    """
    sizes = F.collect_list(F.col(size_col).cast("bigint")).over(
        Window.partitionBy(*CHUNK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    init = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(False).alias("ok"))

    def step(acc, size):
        fits = F.lit(cap) > acc["total"] + size
        return F.struct(
            F.when(fits, acc["total"] + size).otherwise(acc["total"]).alias("total"), fits.alias("ok")
        )

    folded = df.withColumn("_fold", F.aggregate(sizes, init, step))
    return folded.withColumn("admitted", F.col("_fold.ok")).withColumn(
        "end_offset", F.when(F.col("_fold.ok"), F.col("_fold.total"))
    ).drop("_fold")


def budget_admission(frames: DataFrame, cap: int = OUTPUT_BUDGET) -> DataFrame:
    """Admission rows with payloads kept: events with a payload, in display order."""
    events = distinct_events(frames).where(F.col("payload").isNotNull())
    events = events.withColumn("size", F.octet_length("payload"))
    return admit_in_order(events, "display_no", "size", cap)


def frame_budget_admission(frames: DataFrame, cap: int = OUTPUT_BUDGET) -> DataFrame:
    return budget_admission(frames, cap).select(
        "file_name", "chunk_start", "display_no", "size", "admitted", "end_offset"
    )


def decode_counters(frames: DataFrame, cap: int = OUTPUT_BUDGET) -> DataFrame:
    """Per chunk: frames with a payload, written and refused by the budget, bytes written,
    and display events without a payload."""
    adm = budget_admission(frames, cap).groupBy(*CHUNK).agg(
        F.count("*").alias("frames"),
        F.count_if("admitted").alias("written"),
        F.coalesce(F.max("end_offset"), F.lit(0)).cast("bigint").alias("bytes_written"),
    )
    nulls = (
        by_chunk(frames)
        .groupBy(*CHUNK)
        .agg(F.count_distinct(F.when(F.col("payload").isNull(), F.col("display_no"))).alias("null_payloads"))
    )
    out = adm.join(nulls, CHUNK)
    return out.select(
        "file_name",
        "chunk_start",
        F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
        (F.coalesce("frames", F.lit(0)) - F.coalesce("written", F.lit(0))).cast("bigint").alias("refused"),
        F.coalesce("bytes_written", F.lit(0)).cast("bigint").alias("bytes_written"),
        F.col("null_payloads").cast("bigint"),
    )


def join_bytes(parts: Column) -> Column:
    """Concatenate an array of byte strings in order (linear, unlike a pairwise fold).

    Strings of Spark hold their bytes unchanged, so no byte has to leave the JVM for this.
    """
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def chunk_frame_blobs(frames: DataFrame, cap: int = OUTPUT_BUDGET) -> DataFrame:
    """Per chunk: admitted payloads concatenated in display order with cumulative end offsets.

    A chunk's blob is bounded by the budget `cap`.
    """
    admitted = budget_admission(frames, cap).where("admitted")
    grouped = admitted.groupBy(*CHUNK).agg(
        F.array_sort(F.collect_list(F.struct("display_no", "end_offset", "payload"))).alias("fr")
    )
    return grouped.select(
        "file_name",
        "chunk_start",
        F.size("fr").alias("n"),
        join_bytes(F.col("fr.payload")).alias("blob"),
        F.transform("fr", lambda x: x["end_offset"].cast("int")).alias("ends"),
    )


def slice_blobs(blobs: DataFrame) -> DataFrame:
    """Cut blobs back into frames: slice i runs from ends[i-1] (0 for i = 0) to ends[i]."""
    exploded = blobs.select("file_name", "chunk_start", "blob", "ends", F.posexplode("ends").alias("i", "end"))
    prev = F.when(F.col("i") == 0, F.lit(0)).otherwise(F.element_at("ends", F.col("i")))
    return exploded.select(
        "file_name",
        "chunk_start",
        F.col("i").cast("int").alias("i"),
        prev.cast("int").alias("slice_start"),
        (F.col("end") - prev).cast("int").alias("length"),
        F.expr("substring(blob, slice_start + 1, length)").alias("frame"),
    )


def frame_slices_from_blobs(frames: DataFrame, cap: int = OUTPUT_BUDGET) -> DataFrame:
    return slice_blobs(chunk_frame_blobs(frames, cap))


def first_frames_per_chunk(frames: DataFrame, n: int = 12) -> DataFrame:
    """The first n events with a payload of every chunk, idx from 0."""
    events = distinct_events(frames).where(F.col("payload").isNotNull())
    top = first_k(events, CHUNK, ["display_no"], n, salt_col="display_no")
    return top.select("file_name", "chunk_start", "display_no", "idx", "payload")


def duplicate_frame_payloads(frames: DataFrame) -> DataFrame:
    """Payloads shared by two or more distinct display events.

    Payloads are grouped by their SHA-256 digest and length, so only the digest is
    shuffled, and partial aggregation absorbs a payload shared by many events.
    """
    events = (
        frames.where(F.col("payload").isNotNull())
        .select(*EVENT_KEY, F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
        .dropDuplicates([*EVENT_KEY, "digest", "size"])
    )
    grouped = events.groupBy("digest", "size").agg(
        F.count("*").alias("events"), F.min(F.struct(*EVENT_KEY)).alias("first")
    )
    return grouped.where("events >= 2").select(
        "first.file_name", "first.chunk_start", "first.display_no", "events", F.col("size").cast("int")
    )


def frame_size_quantiles(frames: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of frame size per file; rank error at most n / accuracy."""
    sizes = distinct_events(frames).where(F.col("payload").isNotNull())
    q = F.percentile_approx(F.octet_length("payload"), [0.5, 0.9, 0.99], accuracy)
    agg = sizes.groupBy("file_name").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select(
        "file_name",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# Reference SQL over a `decoded_frames` view, used to test the jobs.
FRAME_SAMPLING_SQL = """
WITH ev AS (SELECT DISTINCT ON (file_name, chunk_start, display_no) * FROM decoded_frames),
kept AS (SELECT * FROM ev WHERE display_no >= 4 AND display_no % 5 = 0)
SELECT file_name, chunk_start, display_no AS decoder_frame,
       CAST((row_number() OVER (PARTITION BY file_name, chunk_start ORDER BY display_no) - 1) * 5 AS BIGINT) AS frame_label,
       state, payload
FROM kept
"""

FIRST_FRAMES_PER_CHUNK_SQL = """
WITH ev AS (SELECT DISTINCT ON (file_name, chunk_start, display_no) * FROM decoded_frames WHERE payload IS NOT NULL)
SELECT file_name, chunk_start, display_no, CAST(idx AS INTEGER) AS idx, payload
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, chunk_start ORDER BY display_no) - 1 AS idx FROM ev)
WHERE idx < 12
"""

DUPLICATE_FRAME_PAYLOADS_SQL = """
WITH ev AS (SELECT DISTINCT file_name, chunk_start, display_no, payload FROM decoded_frames WHERE payload IS NOT NULL),
g AS (SELECT min({'f': file_name, 'c': chunk_start, 'd': display_no}) AS first, count(*) AS events,
             CAST(octet_length(payload) AS INTEGER) AS size
      FROM ev GROUP BY payload HAVING count(*) >= 2)
SELECT first.f AS file_name, first.c AS chunk_start, first.d AS display_no, events, size FROM g
"""

"""Keyed frame messages: pack, unpack, regroup by key, per-key counts, export windows.

A message is `(key, value)` with key `file_chunk` and value = 8-byte big-endian
frame label followed by the image bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwork.functions.binary import be8_to_long, pack_label, unpack_image
from reelwork.operators import frames as fr
from reelwork.operators.ranking import first_k, positions

REDUCERS = 8


def chunk_key(file_name: str = "file_name", chunk_start: str = "chunk_start", divisor: int = fr.CHUNK_DIVISOR):
    """`file_name || '_' || (chunk_start div divisor)`."""
    return F.concat_ws("_", F.col(file_name), F.expr(f"{chunk_start} div {int(divisor)}").cast("string"))


def pack_messages(sampled: DataFrame, divisor: int = fr.CHUNK_DIVISOR) -> DataFrame:
    """Sampled frames with a payload become keyed messages with their image file name."""
    rows = sampled.where(F.col("payload").isNotNull()).withColumn("key", chunk_key(divisor=divisor))
    return rows.select(
        "file_name",
        "chunk_start",
        "decoder_frame",
        "key",
        pack_label("frame_label", "payload").alias("value"),
        F.concat_ws("_", "key", F.col("frame_label").cast("string"), F.lit("map.jpg")).alias("image_name"),
    )


def pack_frame_messages(frames: DataFrame, every: int = fr.EVERY, divisor: int = fr.CHUNK_DIVISOR) -> DataFrame:
    return pack_messages(fr.frame_sampling(frames, every), divisor)


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed messages (value of 8 bytes or more) and the short ones."""
    ok = F.octet_length("value") >= 8
    return messages.where(ok), messages.where(~ok)


def unpack_frame_messages(messages: DataFrame) -> DataFrame:
    """Label and image of every well-formed message; short values are left out."""
    good, _ = split_messages(messages)
    return good.select("seq_file", "rec_no", "key", be8_to_long("value").alias("label"), unpack_image("value").alias("image"))


def in_parts(rows: DataFrame, order: list[str], reducers: int = REDUCERS) -> DataFrame:
    """Give every row a part 0..reducers-1 by hash of key, and its position `pos` there, by key and then `order`.

    Positions come from a distributed range sort, so one part never has to be
    numbered by a single task.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(reducers)).cast("int"))
    return positions(dealt, ["part"], ["key", *order])


def regroup_messages(messages: DataFrame, reducers: int = REDUCERS) -> DataFrame:
    """Messages in parts by key, each part ordered by key, label, image."""
    rows = unpack_frame_messages(messages).select("key", "label", "image")
    return in_parts(rows, ["label", "image"], reducers).select("part", "pos", "key", "label", "image")


def messages_per_key(messages: DataFrame) -> DataFrame:
    """Per key: rows, value bytes, short values, repeated (key, value) rows, label range.

    Values are grouped by digest and length first, so only digests are shuffled
    and a hot key is spread over its distinct values.
    """
    labelled = messages.select(
        "key",
        F.sha2("value", 256).alias("digest"),
        F.octet_length("value").alias("size"),
        F.when(F.octet_length("value") >= 8, be8_to_long("value")).alias("label"),
    )
    per_value = labelled.groupBy("key", "digest", "size", "label").agg(F.count("*").alias("c"))
    return per_value.groupBy("key").agg(
        F.sum("c").alias("n"),
        F.sum(F.col("size") * F.col("c")).cast("bigint").alias("value_bytes"),
        F.sum(F.when(F.col("size") < 8, F.col("c")).otherwise(0)).cast("bigint").alias("short_values"),
        (F.sum("c") - F.count("*")).cast("bigint").alias("repeats"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    )


def approx_distinct_message_keys(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sequence file: exact record count, HyperLogLog estimates of distinct keys and values."""
    return messages.groupBy("seq_file").agg(
        F.count("*").alias("records"),
        F.approx_count_distinct("key", rsd).alias("keys"),
        F.approx_count_distinct("value", rsd).alias("values"),
    )


def export_window(messages: DataFrame, lo: int = 12, hi: int = 38) -> tuple[DataFrame, DataFrame]:
    """Records with lo < idx < hi per sequence file (idx = rank by rec_no from 0).

    Returns (exported rows, quarantined short records). Only the first `hi`
    records of each file are ranked, through a salted first-k.
    """
    head = first_k(messages, ["seq_file"], ["rec_no", "key", "value"], hi, rank_col="idx")
    window = head.where(F.col("idx") > lo).withColumn("idx", F.col("idx").cast("bigint"))
    good, short = split_messages(window)
    out = good.select(
        "seq_file",
        "idx",
        "key",
        be8_to_long("value").alias("label"),
        unpack_image("value").alias("image"),
    ).withColumn("name", F.concat(F.col("key"), F.lit("_"), F.col("label").cast("string"), F.lit(".jpg")))
    return out.select("seq_file", "idx", "key", "label", "name", "image"), short


def export_frames(messages: DataFrame, lo: int = 12, hi: int = 38) -> DataFrame:
    return export_window(messages, lo, hi)[0]


def extract_frames_with_quarantine(
    frames: DataFrame,
    headers: DataFrame,
    every: int = fr.EVERY,
    cap: int = fr.OUTPUT_BUDGET,
    divisor: int = fr.CHUNK_DIVISOR,
    warmup: int = fr.WARMUP,
) -> tuple[DataFrame, DataFrame]:
    """Decode-job tail: (messages of admitted frames, frames of files without a header).

    Events of files with a header are kept from display_no `warmup` on, every
    `every`-th one (0 keeps all), with a payload; they are admitted greedily into
    the per-chunk budget, and admitted frames are labelled rank x every.
    """
    events = fr.distinct_events(frames)
    named = headers.select("file_name").distinct()
    with_header = events.join(named, "file_name", "left_semi")
    orphans = events.join(named, "file_name", "left_anti")
    keep = (F.col("display_no") >= warmup) & F.col("payload").isNotNull()
    if every > 0:
        keep = keep & (F.col("display_no") % every == 0)
    picked = with_header.where(keep).withColumn("size", F.octet_length("payload"))
    admitted = fr.admit_in_order(picked, "display_no", "size", cap).where("admitted")
    rank = F.row_number().over(Window.partitionBy(*fr.CHUNK).orderBy("display_no")) - 1
    labelled = admitted.withColumn("frame_label", (rank * (every if every > 0 else 1)).cast("bigint"))
    out = labelled.select(
        "file_name",
        "chunk_start",
        F.col("display_no").alias("decoder_frame"),
        "frame_label",
        chunk_key(divisor=divisor).alias("key"),
        pack_label("frame_label", "payload").alias("value"),
    )
    return out, orphans


def extract_frames(frames: DataFrame, headers: DataFrame, every: int = fr.EVERY, cap: int = fr.OUTPUT_BUDGET) -> DataFrame:
    return extract_frames_with_quarantine(frames, headers, every, cap)[0]


def sequence_file_roundtrip(messages: DataFrame, folder: str) -> DataFrame:
    """Write each seq_file's records (by rec_no) as one sequence file under `folder`, then read them back."""
    from reelwork.sinks.files import read_sequence_files, write_sequence_files

    names = write_sequence_files(messages, folder, "seq_file", "rec_no")
    return read_sequence_files(messages.sparkSession, folder, names)


# Reference SQL over a `frame_messages` view, used to test the jobs. The label is read
# from the hex text of the first 8 bytes, as two 32-bit halves, in two's complement.
_LABEL_SQL = """CAST(CAST(('0x' || substr(hex(value), 1, 8))::BIGINT AS HUGEINT) * 4294967296
  + ('0x' || substr(hex(value), 9, 8))::BIGINT
  - CASE WHEN ('0x' || substr(hex(value), 1, 8))::BIGINT >= 2147483648 THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END
  AS BIGINT)"""

UNPACK_FRAME_MESSAGES_SQL = f"""
SELECT seq_file, rec_no, key, {_LABEL_SQL} AS label, unhex(substr(hex(value), 17)) AS image
FROM frame_messages WHERE octet_length(value) >= 8
"""

MESSAGES_PER_KEY_SQL = f"""
SELECT key, count(*) AS n, CAST(sum(octet_length(value)) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE octet_length(value) < 8) AS short_values,
       count(*) - count(DISTINCT value) AS repeats,
       min(CASE WHEN octet_length(value) >= 8 THEN {_LABEL_SQL} END) AS min_label,
       max(CASE WHEN octet_length(value) >= 8 THEN {_LABEL_SQL} END) AS max_label
FROM frame_messages GROUP BY key
"""

APPROX_DISTINCT_MESSAGE_KEYS_SQL = """
SELECT seq_file, count(*) AS records, count(DISTINCT key) AS keys, count(DISTINCT value) AS "values"
FROM frame_messages GROUP BY seq_file
"""

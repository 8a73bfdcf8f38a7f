"""Raw source files against the chunks that were delivered of them.

`raw_files` has one row per file: (raw_id, file_name, start, content), `start` being the
stream offset of the first byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.operators.chunks import latest_chunks
from reelwork.operators.codes import start_code_index
from reelwork.operators.scan import materialize
from reelwork.sinks.row_files import write_files
from reelwork.sources.byte_ranges import read_byte_ranges

RANGE_BYTES = 65_536


def raw_file_start_codes(raw_files: DataFrame, chunks: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Start codes of raw files, and whether the delivered chunks have them: (raw_id, file_name, offset, code, in_chunks).

    The files are laid out in `folder`, each named by its raw_id, and read from there as byte ranges.
    """
    run = write_files(raw_files.select(F.col("raw_id").cast("string").alias("name"), F.col("content").alias("bytes")), folder)
    codes = start_code_index(read_byte_ranges(raw_files.sparkSession, run, range_bytes))
    named = raw_files.select("raw_id", "file_name", "start")
    found = codes.select(F.col("file_name").cast("long").alias("raw_id"), F.col("offset").alias("at"), "code").join(named, "raw_id")
    delivered = start_code_index(chunks).distinct().withColumn("in_chunks", F.lit(True))
    return (
        found.withColumn("offset", F.col("start") + F.col("at"))
        .join(delivered, ["file_name", "offset", "code"], "left")
        .select("raw_id", "file_name", "offset", "code", F.coalesce("in_chunks", F.lit(False)).alias("in_chunks"))
    )


def in_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with (start, content) cut at multiples of RANGE_BYTES: keys, block, lo, hi and piece."""
    end = F.col("start") + F.octet_length("content")
    blocks = F.sequence(F.floor(F.col("start") / RANGE_BYTES), F.floor((end - 1) / RANGE_BYTES))
    cut = rows.where(F.octet_length("content") > 0).select("*", F.explode(blocks).alias("block"))
    lo, hi = F.greatest("start", F.col("block") * RANGE_BYTES), F.least(end, (F.col("block") + 1) * RANGE_BYTES)
    return cut.select(*keys, "block", lo.alias("lo"), hi.alias("hi"), part("content", F.col("start"), lo, hi).alias("piece"))


def part(content: str, start: Column, lo: Column, hi: Column) -> Column:
    """The bytes from offset lo to hi of content that begins at `start`."""
    return F.substring(content, (lo - start + 1).cast("int"), (hi - lo).cast("int"))


@F.pandas_udf(T.LongType())
def first_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    """Place of the first differing byte of two values of one length; null for null values."""
    return pd.Series([None if x is None else int((np.frombuffer(x, np.uint8) != np.frombuffer(y, np.uint8)).argmax()) for x, y in zip(a, b)], dtype="Int64")


def delivery_audit(raw_files: DataFrame, chunks: DataFrame) -> DataFrame:
    """For each raw file its size, the chunks delivered of it, how many of them differ, missing bytes, and the first offset with either problem.

    Files and chunks meet in blocks of offsets, so a large file is compared by many tasks.
    """
    raw = in_blocks(raw_files, "raw_id", "file_name")
    sent = in_blocks(latest_chunks(chunks).withColumn("chunk", F.col("start")), "file_name", "chunk")
    sent = sent.select("file_name", "block", "chunk", F.col("lo").alias("sent_lo"), F.col("hi").alias("sent_hi"), F.col("piece").alias("sent_piece"))
    both = raw.join(sent, ["file_name", "block"]).withColumns({"from": F.greatest("lo", "sent_lo"), "to": F.least("hi", "sent_hi")}).where("from < to")
    ours, theirs = part("piece", F.col("lo"), F.col("from"), F.col("to")), part("sent_piece", F.col("sent_lo"), F.col("from"), F.col("to"))
    both = both.select("raw_id", "block", "chunk", "from", "to", F.when(ours != theirs, ours).alias("a"), F.when(ours != theirs, theirs).alias("b"))
    pairs = materialize(both.select("raw_id", "block", "chunk", "from", "to", (F.col("from") + first_difference("a", "b")).alias("differs")))

    of_chunks = pairs.groupBy("raw_id", "chunk").agg(F.min("differs").alias("differs")).groupBy("raw_id")
    compared = of_chunks.agg(F.count("*").alias("chunks"), F.count("differs").alias("changed_chunks"), F.min("differs").alias("differs"))

    covered = pairs.groupBy("raw_id", "block").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("spans"))
    blocks = raw.select("raw_id", "block", "lo", "hi").join(covered, ["raw_id", "block"], "left")
    none = F.lit(None).cast("bigint")
    begin = F.struct(F.col("lo").alias("at"), F.lit(0).cast("bigint").alias("missing"), none.alias("first"))
    spans = F.concat(F.coalesce("spans", F.array()), F.array(F.struct(F.col("hi").alias("from"), F.col("hi").alias("to"))))

    def step(seen: Column, span: Column) -> Column:
        gap = F.greatest(span["from"] - seen["at"], F.lit(0))
        return F.struct(
            F.greatest(seen["at"], span["to"]).alias("at"),
            (seen["missing"] + gap).alias("missing"),
            F.coalesce(seen["first"], F.when(gap > 0, seen["at"])).alias("first"),
        )

    gaps = blocks.select("raw_id", F.aggregate(spans, begin, step).alias("gap")).groupBy("raw_id").agg(F.sum("gap.missing").alias("missing_bytes"), F.min("gap.first").alias("gap"))
    sized = raw_files.select("raw_id", "file_name", F.octet_length("content").cast("bigint").alias("size"))
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("chunks", "changed_chunks", "missing_bytes")]
    return sized.join(compared, "raw_id", "left").join(gaps, "raw_id", "left").select("raw_id", "file_name", "size", *counts, F.least("gap", "differs").alias("first_problem"))

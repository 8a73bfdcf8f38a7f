"""Delivery coverage, catalog reconciliation and re-cutting of chunked files.

Re-cutting never gathers a whole file: every kept chunk emits the pieces it
holds of each new fixed-size range it overlaps, and only the pieces of one new
range (at most its size) meet in one group. Whether a new range is clean
(no missing byte inside it) is decided from the chunk's own run bounds, so no
extra join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwork.operators.chunks import CHUNK_KEY, framed_chunks, latest_chunks, latest_lengths
from reelwork.operators.codes import scan_codes
from reelwork.operators.frames import join_bytes
from reelwork.operators.scan import exclusive_scan, materialize

RECHUNK_SIZE = 65_536
SPLIT_SIZE = 1_000_000
SEQUENCE_HEADER = 0xB3


def last_segment(path: Column) -> Column:
    """Last non-empty '/'-separated segment, so trailing and doubled slashes do not matter."""
    return F.element_at(F.filter(F.split(path, "/"), lambda t: t != ""), -1)


def file_byte_totals(chunks: DataFrame) -> DataFrame:
    """Per file: deliveries, distinct starts, conflicting redeliveries, kept bytes, gaps, overlaps."""
    digests = chunks.select("file_name", "start", F.sha2("content", 256).alias("_digest"))
    per_start = digests.groupBy("file_name", "start").agg(F.count("*").alias("_rows"), F.count_distinct("_digest").alias("_variants"))
    deliveries = per_start.groupBy("file_name").agg(
        F.sum("_rows").cast("bigint").alias("deliveries"),
        F.count("*").cast("bigint").alias("chunks"),
        F.count_if(F.col("_variants") >= 2).cast("bigint").alias("conflicts"),
    )
    kept = materialize(latest_lengths(chunks).withColumn("end", F.col("start") + F.col("length")))
    prev_end = F.col("_prev_end")
    flagged = exclusive_scan(kept, ["file_name"], "start", "end", "last", "_prev_end").select(
        "file_name", "start", "end", "length",
        (F.col("start") > prev_end).alias("_gap"),
        (F.col("start") < prev_end).alias("_overlap"),
    )
    spans = flagged.groupBy("file_name").agg(
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.min("start").alias("first_start"),
        F.max("end").alias("end"),
        F.count_if("_gap").cast("bigint").alias("gaps"),
        F.count_if("_overlap").cast("bigint").alias("overlaps"),
    )
    out = deliveries.join(spans, "file_name")
    complete = (F.col("gaps") == 0) & (F.col("overlaps") == 0) & (F.col("first_start") == 0)
    return out.select(
        "file_name", "deliveries", "chunks", "conflicts", "total_bytes", "first_start", "end", "gaps", "overlaps",
        complete.alias("complete"),
    )


def catalog_reconcile(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """One row per name in the catalog or in the chunks, with status and name checks."""
    catalog = files.select(
        F.coalesce(F.col("file_name"), last_segment(F.col("path"))).alias("name"),
        "file_id",
        last_segment(F.col("path")).alias("path_name"),
        F.lower(F.trim(F.col("container"))).alias("container"),
    )
    first = catalog.groupBy("name").agg(F.min(F.struct("file_id", "path_name", "container")).alias("c"))
    cat = first.select("name", "c.file_id", "c.path_name", "c.container", F.lit(True).alias("_cat"))
    seen = chunks.select(F.col("file_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    seen = seen.withColumn("_bytes", F.lit(True))
    both = cat.join(seen, "name", "full")
    status = (
        F.when(F.col("_cat") & F.col("_bytes"), "ok").when(F.col("_cat"), "no_bytes").otherwise("not_in_catalog")
    )
    return both.select(
        "name",
        "file_id",
        "path_name",
        status.alias("status"),
        F.when(F.col("_cat"), F.col("path_name") == F.col("name")).alias("name_matches"),
        "container",
    )


def recut_pieces(framed: DataFrame, size: int) -> DataFrame:
    """Pieces of kept chunks cut at multiples of `size`, with `k` (new range index) and `clean`.

    Where chunks overlap, the bytes of the one that starts first count.

    A new range k is clean when the chunk's contiguous run covers it from k x size
    to its end (or to the end of the file's bytes).
    """
    c = F.lit(size).cast("bigint")
    first_k = F.floor(F.col("_from") / c).cast("bigint")
    last_k = F.floor((F.col("end") - 1) / c).cast("bigint")
    own = framed.withColumn("_from", F.greatest("start", "covered_to")).where(F.col("_from") < F.col("end"))
    rows = own.withColumn("k", F.explode(F.sequence(first_k, last_k)))
    lo = F.greatest(F.col("_from"), F.col("k") * c)
    hi = F.least(F.col("end"), (F.col("k") + 1) * c)
    range_end = F.least((F.col("k") + 1) * c, F.col("file_end"))
    clean = (F.col("run_start") <= F.col("k") * c) & (F.col("run_end") >= range_end)
    return rows.select(
        "file_name",
        "k",
        lo.alias("lo"),
        (hi - lo).alias("n"),
        F.substring("content", (lo - F.col("start") + 1).cast("int"), (hi - lo).cast("int")).alias("piece"),
        clean.alias("clean"),
        ((lo == F.col("k") * c) & (hi == range_end)).alias("whole"),
    )


def assemble(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each new range in offset order; a piece that is the whole range skips the shuffle."""
    whole = pieces.where("whole").select("file_name", "k", F.col("piece").alias("content"))
    parts = pieces.where("not whole").groupBy("file_name", "k").agg(
        F.array_sort(F.collect_list(F.struct("lo", "piece"))).alias("p")
    )
    joined = parts.select("file_name", "k", join_bytes(F.col("p.piece")).alias("content"))
    return whole.unionByName(joined)


def rechunk_files_with_quarantine(chunks: DataFrame, size: int = RECHUNK_SIZE) -> tuple[DataFrame, DataFrame]:
    """(new chunks of `size` bytes aligned to file offsets, ranges that touch missing bytes)."""
    pieces = recut_pieces(framed_chunks(chunks), size)
    good = assemble(pieces.where("clean")).select(
        "file_name",
        (F.col("k") * size).alias("start"),
        F.octet_length("content").cast("bigint").alias("length"),
        "content",
    )
    bad = pieces.where("not clean").select("file_name", (F.col("k") * size).alias("start")).distinct()
    return good, bad


def rechunk_files(chunks: DataFrame, size: int = RECHUNK_SIZE) -> DataFrame:
    return rechunk_files_with_quarantine(chunks, size)[0]


def decodable_chunks(chunks: DataFrame, files: DataFrame, block: int = RECHUNK_SIZE) -> DataFrame:
    """Elementary streams cut where a sequence header begins, so that each chunk can be decoded by itself.

    In every stretch without a missing byte, the first header that begins in a block of
    `block` file offsets is a cut. A stretch is cut into (file_name, start, length,
    at_header, content) from its first byte or a cut up to the next cut; only its
    first chunk can begin without a header. How the bytes were delivered does not matter.

    Each delivered chunk is cut by itself. Its first bytes belong to the last cut before
    it, which is looked up over one small row per chunk, and pieces of one new chunk meet in one group.
    """
    streams = catalog_reconcile(files, chunks).where("container = 'es'").select(F.col("name").alias("file_name"))
    framed = framed_chunks(chunks.join(streams, "file_name", "left_semi"))
    headers = scan_codes(framed, passthrough=("run_id",), after_bytes=0).where(F.col("code") == SEQUENCE_HEADER)
    first = headers.groupBy("file_name", "run_id", F.floor(F.col("offset") / block)).agg(F.min(F.struct("offset", "chunk_start")).alias("cut"))
    in_chunk = first.groupBy("file_name", F.col("cut.chunk_start").alias("start")).agg(F.array_sort(F.collect_list("cut.offset")).alias("cuts"))
    cuts = materialize(framed.select(*CHUNK_KEY, "run_id").join(in_chunk, CHUNK_KEY, "left"))
    cuts = exclusive_scan(cuts, ["file_name", "run_id"], "start", F.element_at("cuts", -1), "last", "_before")
    owner = F.coalesce("_before", "run_id")
    opens = F.concat(F.array(owner), F.coalesce("cuts", F.array().cast("array<bigint>")))
    rows = framed.where("length > 0").join(cuts.select(*CHUNK_KEY, opens.alias("opens")), CHUNK_KEY).select("file_name", "start", "end", "content", "opens", F.posexplode("opens").alias("_i", "cut"))
    lo = F.greatest("start", "cut")
    hi = F.coalesce(F.get("opens", F.col("_i") + 1), F.col("end"))
    piece = F.substring("content", (lo - F.col("start") + 1).cast("int"), (hi - lo).cast("int"))
    pieces = rows.where(lo < hi).select("file_name", "cut", lo.alias("lo"), piece.alias("piece"))
    whole = pieces.groupBy("file_name", F.col("cut").alias("start")).agg(F.array_sort(F.collect_list(F.struct("lo", "piece"))).alias("p"))
    whole = whole.select("file_name", "start", join_bytes(F.col("p.piece")).alias("content"))
    at_header = F.substring("content", 1, 4) == F.unhex(F.lit("000001B3"))
    return whole.select("file_name", "start", F.octet_length("content").cast("bigint").alias("length"), at_header.alias("at_header"), "content")


def split_files_with_quarantine(chunks: DataFrame, size: int = SPLIT_SIZE) -> tuple[DataFrame, DataFrame]:
    """(pieces `<file>_chunk<i>` of whole files, files with a gap or not starting at 0)."""
    framed = framed_chunks(chunks)
    complete = framed.where("file_complete")
    pieces = assemble(recut_pieces(complete, size))
    out = pieces.select(
        "file_name",
        (F.col("k") + 1).cast("int").alias("piece"),
        F.concat(F.col("file_name"), F.lit("_chunk"), (F.col("k") + 1).cast("string")).alias("name"),
        "content",
    )
    bad = framed.where("not file_complete").select("file_name").distinct()
    return out, bad


def split_files(chunks: DataFrame, size: int = SPLIT_SIZE) -> DataFrame:
    return split_files_with_quarantine(chunks, size)[0]


def ingest_chunks_upsert(chunks: DataFrame) -> DataFrame:
    """The chunk table after merging deliveries: one row per (file_name, start), latest wins."""
    kept = latest_chunks(chunks)
    return kept.select(*CHUNK_KEY, "path", "length", "content", "received_at")


# Reference SQL over `media_files` and `media_chunks` views, used to test the jobs.
CATALOG_RECONCILE_SQL = """
WITH cat AS (
  SELECT coalesce(file_name, list_filter(string_split(path, '/'), lambda t: t <> '')[-1]) AS name, file_id,
         list_filter(string_split(path, '/'), lambda t: t <> '')[-1] AS path_name, lower(trim(container)) AS container
  FROM media_files),
first AS (SELECT name, arg_min(file_id, file_id) AS file_id, arg_min(path_name, file_id) AS path_name,
                 arg_min(container, file_id) AS container FROM cat GROUP BY name),
seen AS (SELECT DISTINCT file_name AS name FROM media_chunks WHERE file_name IS NOT NULL)
SELECT coalesce(first.name, seen.name) AS name, first.file_id, first.path_name,
       CASE WHEN first.name IS NOT NULL AND seen.name IS NOT NULL THEN 'ok'
            WHEN first.name IS NOT NULL THEN 'no_bytes' ELSE 'not_in_catalog' END AS status,
       CASE WHEN first.name IS NOT NULL THEN first.path_name = first.name END AS name_matches,
       first.container
FROM first FULL OUTER JOIN seen ON first.name = seen.name
"""

FILE_BYTE_TOTALS_SQL = """
WITH d AS (SELECT * FROM media_chunks WHERE file_name IS NOT NULL AND start IS NOT NULL AND content IS NOT NULL),
per_start AS (SELECT file_name, start, count(*) AS rows, count(DISTINCT content) AS variants FROM d GROUP BY ALL),
dl AS (SELECT file_name, CAST(sum(rows) AS BIGINT) AS deliveries, count(*) AS chunks,
              count(*) FILTER (WHERE variants >= 2) AS conflicts FROM per_start GROUP BY file_name),
kept AS (SELECT file_name, start, octet_length(arg_max(content, {'r': received_at, 'c': content})) AS length FROM d GROUP BY ALL),
o AS (SELECT *, start + length AS "end",
             lag(start + length) OVER (PARTITION BY file_name ORDER BY start) AS prev_end
      FROM kept),
s AS (SELECT file_name, CAST(sum(length) AS BIGINT) AS total_bytes, min(start) AS first_start, max("end") AS "end",
             count(*) FILTER (WHERE start > prev_end) AS gaps, count(*) FILTER (WHERE start < prev_end) AS "overlaps"
      FROM o GROUP BY file_name)
SELECT dl.*, total_bytes, first_start, "end", gaps, "overlaps", gaps = 0 AND "overlaps" = 0 AND first_start = 0 AS complete
FROM dl JOIN s USING (file_name)
"""

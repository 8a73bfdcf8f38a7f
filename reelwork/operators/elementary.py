"""Video of catalogued files whatever their container: a seek index of pictures, and an inventory.

The video packets of transport streams, program streams and PVA files are joined into a chunk
table of elementary streams, where a position in the stream takes the place of the
file offset. So every job over chunks (start codes, headers, coded pictures) reads demultiplexed
video as it reads plain files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwork.functions.binary import byte_at
from reelwork.operators.chunks import framed_chunks, latest_lengths, split_null_keys
from reelwork.operators.codes import scan_codes
from reelwork.operators.coverage import last_segment
from reelwork.operators.demux import demux_pva, program_video, transport_video
from reelwork.operators.frames import join_bytes
from reelwork.operators.headers import decode_sequence_pair
from reelwork.operators.pictures import coded_pictures
from reelwork.operators.scan import exclusive_scan, exclusive_scans, materialize
from reelwork.operators.syntax import PICTURE_START, SEQUENCE_HEADER

#: Bytes of a stream that are joined into one chunk, about.
STREAM_CHUNK = 65_536
CONTAINERS = ("ts", "ps", "pva")
PACKET_COLUMNS = ["file_name", "offset", "pts", "es_offset", "data"]


def video_packets(chunks: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(video packets of all complete container files with position and PTS, files set aside for a bad stream id)."""
    transport, bad = transport_video(chunks, files)
    others = [f(chunks, files).select(*PACKET_COLUMNS) for f in (program_video, demux_pva)]
    return transport.select(*PACKET_COLUMNS).unionByName(others[0]).unionByName(others[1]), bad


def stream_chunks(packets: DataFrame) -> DataFrame:
    """Packets joined to chunks of their stream; `places` has the position in the stream and the file offset of each packet."""
    block = F.floor(F.col("es_offset") / STREAM_CHUNK)
    parts = F.array_sort(F.collect_list(F.struct("es_offset", "offset", "data")))
    joined = packets.where(F.octet_length("data") > 0).groupBy("file_name", block).agg(parts.alias("p"))
    places = F.transform("p", lambda x: F.struct(x["es_offset"].alias("at"), x["offset"].alias("offset")))
    return joined.select(
        F.col("file_name").alias("path"), "file_name", F.col("p")[0]["es_offset"].alias("start"), join_bytes(F.col("p.data")).alias("content"),
        F.lit(None).cast("timestamp").alias("received_at"), places.alias("places"),
    )


def picture_time_index(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Every coded picture of container files with its time stamp and the packet to seek to.

    A packet header with a PTS marks the position in the stream where its data begins. A picture
    takes the last mark up to its first byte, unless an earlier picture begins there or
    later: each mark serves one picture. Files that demultiplexing sets aside have no rows.
    """
    packets = materialize(video_packets(chunks, files)[0])
    streams = stream_chunks(packets)
    pictures = scan_codes(framed_chunks(streams.drop("places")), after_bytes=0).where(F.col("code") == PICTURE_START)
    last = F.element_at(F.filter("places", lambda x: x["at"] <= F.col("at")), -1)["offset"]
    places = streams.select("file_name", F.col("start").alias("chunk_start"), "places")
    pictures = pictures.select("file_name", "chunk_start", F.col("offset").alias("at")).join(places, ["file_name", "chunk_start"])
    pictures = pictures.select("file_name", "at", last.alias("packet_offset"))
    marks = packets.where("pts is not null").groupBy("file_name", F.col("es_offset").alias("at")).agg(F.max_by("pts", "offset").alias("pts"))
    rows = marks.join(pictures, ["file_name", "at"], "full").withColumn("mark", F.when(F.col("pts").isNotNull(), F.struct("at", "pts")))
    picture = F.col("packet_offset").isNotNull()
    before = [("mark", "last", "mark_before"), (F.when(picture, F.col("at")), "last", "picture_before"), (picture.cast("bigint"), "sum", "pictures_before")]
    rows = exclusive_scans(materialize(rows), ["file_name"], "at", before).where(picture).withColumn("mark", F.coalesce("mark", "mark_before"))
    unused = F.col("picture_before").isNull() | (F.col("picture_before") < F.col("mark.at"))
    return rows.select(
        "file_name", F.col("at").alias("es_offset"), F.coalesce("pictures_before", F.lit(0)).cast("bigint").alias("picture_no"), "packet_offset",
        F.when(unused, F.col("mark.pts")).alias("pts"),
    )


def first_headers(chunks: DataFrame) -> DataFrame:
    """(file_name, picture_width, picture_height, frame_period) of the first sequence header with extension anywhere in a file."""
    codes = scan_codes(framed_chunks(chunks), after_bytes=18).where(F.col("code") == SEQUENCE_HEADER)
    extended = (F.octet_length("after") == 18) & (F.substring("after", 9, 4) == F.unhex(F.lit("000001B5"))) & (F.shiftright(byte_at("after", 12), 4) == 1)
    first = codes.where(extended).groupBy("file_name").agg(F.min(F.struct("offset", "after")).alias("first"))
    fields = decode_sequence_pair(F.col("first.after"))
    return first.select("file_name", *[fields[name].alias(name) for name in ("picture_width", "picture_height", "frame_period")])


def complete_files(chunks: DataFrame) -> DataFrame:
    """(file_name, complete): whether no byte is missing between offset 0 and the end of the last chunk."""
    spans = materialize(latest_lengths(chunks).select("file_name", "start", (F.col("start") + F.col("length")).alias("end")))
    spans = exclusive_scan(spans, ["file_name"], "start", "end", "max", "before")
    return spans.groupBy("file_name").agg((F.count_if(F.col("start") > F.coalesce("before", F.lit(0))) == 0).alias("complete"))


def media_inventory(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """One row per catalogued file: what became of it, its picture size, number of pictures and playing time in seconds.

    Each catalog row is read by itself, with its own pid or track, also where rows share a name.
    """
    catalog = files.select("file_id", F.coalesce("file_name", last_segment(F.col("path"))).alias("name"), F.lower(F.trim("container")).alias("container"), "video_pid", "track", "path")
    key = F.col("file_id").cast("string").alias("file_name")
    chunks, _ = split_null_keys(chunks)
    own = chunks.withColumnRenamed("file_name", "name").join(catalog.select("name", "container", key), "name")
    own = own.select("path", "file_name", "start", "content", "received_at", "container")
    kinds = catalog.select("file_id", key, "path", "container", "video_pid", "track")
    packets, bad = video_packets(own.where(F.col("container").isin(*CONTAINERS)).drop("container"), kinds)
    plain = own.where(~F.coalesce(F.col("container").isin(*CONTAINERS), F.lit(False))).drop("container")
    video = materialize(stream_chunks(packets).select(*plain.columns).unionByName(plain))
    fields = F.coalesce("fields", F.lit(2))
    pictures = coded_pictures(video).groupBy("file_name").agg(F.count("*").alias("pictures"), F.sum(fields).alias("fields"))
    found = catalog.withColumn("file_name", F.col("file_id").cast("string"))
    for rows in (complete_files(own), bad.withColumn("bad", F.lit(True)), first_headers(video), pictures):
        found = found.join(rows, "file_name", "left")
    packed = F.coalesce(F.col("container").isin(*CONTAINERS), F.lit(False))
    status = (
        F.when(F.col("complete").isNull(), "no_bytes").when(~F.col("complete"), "gaps").when(F.col("bad"), "bad_stream")
        .when(F.col("picture_width").isNull(), "no_header").otherwise("ok")
    )
    known = status.isin("ok", "no_header") | ((status == "gaps") & ~packed)
    seconds = F.coalesce("fields", F.lit(0)) * F.col("frame_period") / F.lit(54_000_000.0)
    values = {"picture_width": F.col("picture_width"), "picture_height": F.col("picture_height"), "frame_period": F.col("frame_period"), "pictures": F.coalesce("pictures", F.lit(0)).cast("bigint"), "seconds": seconds}
    return found.select("file_id", "name", "container", status.alias("status"), *[F.when(known, value).alias(name) for name, value in values.items()])

"""Streaming jobs on a folder named by a URI, stopped and started again."""

import os
from datetime import timedelta

from pyspark.sql import functions as F

from reelwork.operators import coverage, demux
from reelwork.sources import read_table
from reelwork.streaming import jobs


def _rows(df):
    return sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def test_restarted_streams_equal_the_batch_jobs(spark, sf001, tmp_path):
    chunks = read_table(spark, sf001, "media_chunks")
    files = read_table(spark, sf001, "media_files")
    arriving, work = f"file://{tmp_path}/arriving", f"file://{tmp_path}"

    def run():
        ingested = jobs.ingest_chunks_stream(spark, arriving, f"{work}/ingest")
        table = os.path.join(sf001, "media_files.parquet")
        return ingested, jobs.demux_transport_stream_stream(spark, arriving, table, f"{work}/demux")

    chunks.write.parquet(arriving)
    ingested, packets = run()
    assert _rows(packets) == _rows(demux.demux_transport_stream(chunks, files))
    name = packets.agg(F.min("file_name")).first()[0]
    assert name is not None

    # made-up redelivery: the first chunk of one file arrives again, without bytes
    empty = chunks.where((F.col("file_name") == name) & (F.col("start") == 0)).limit(1).withColumns(
        {"content": F.lit(b""), "length": F.lit(0).cast(chunks.schema["length"].dataType), "received_at": F.col("received_at") + F.lit(timedelta(days=999))}
    )
    empty.write.mode("append").parquet(arriving)
    ingested, packets = run()
    everything = spark.read.parquet(arriving)
    assert packets.where(F.col("file_name") == name).count() == 0
    assert _rows(packets) == _rows(demux.demux_transport_stream(everything, files))
    assert _rows(ingested.select("file_name", "start", "content")) == _rows(coverage.ingest_chunks_upsert(everything).select("file_name", "start", "content"))

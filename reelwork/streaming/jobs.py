"""Structured Streaming forms of the batch jobs.

Each job reads its table as a stream, keeps its progress in a checkpoint
folder, and writes every micro-batch with an idempotent write keyed by the
batch id, so a restart from the checkpoint replays at most the last batch and
replaces what that batch wrote: nothing is counted twice.

The jobs run with `availableNow`, which processes everything that has arrived
and stops; the same query with a processing-time trigger runs continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwork.operators import chunks as ch
from reelwork.operators import containers, demux, meter, words

LATE_AFTER = "15 minutes"

# Arrived files are taken together up to this size: a batch has costs of its own, which would grow with the number of files.
BATCH_BYTES = 1 << 30


def _status(spark: SparkSession, path: str):
    """What the file system that holds a path says of it, or None where nothing is there."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(at) if fs.exists(at) else None


def _stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet table as a stream: a folder of files, or one file picked out of its folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    status = _status(spark, path)
    if status is not None and status.isFile():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------------------
# word count
# ---------------------------------------------------------------------------


def word_count_stream(spark: SparkSession, lines_path: str, work_dir: str) -> DataFrame:
    """Running token counts over arriving lines; the counts live in the streaming state store.

    Every batch writes the complete current counts to `work_dir/counts`, replacing the
    previous ones, so the table always equals the word count of the lines read so far.
    """
    counts = words.word_count(_stream(spark, lines_path))
    target = os.path.join(work_dir, "counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(work_dir, "checkpoint"))
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# chunk table upsert
# ---------------------------------------------------------------------------


class ChunkTable:
    """A keyed chunk table kept as a log of delivery batches.

    `upsert(batch, id)` writes the batch's deliveries to `log/batch=<id>` (replacing
    an earlier attempt of the same batch), so merging is append-only and restartable.
    `read()` returns one row per (file_name, start), latest delivery winning, which
    is the same dedupe every chunk job starts with.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        good, bad = ch.split_null_keys(batch)
        good.write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")

    def read(self, names: DataFrame | None = None) -> DataFrame:
        """The whole table, or the files whose `file_name` is in `names`; others are left out before any of their bytes are moved.

        The names are sent to all tasks: they come from one batch, whose size is bounded.
        """
        log = f"{self.root}/log"
        if _status(self.spark, log) is None:
            raise FileNotFoundError(f"no chunk table at {self.root}")
        deliveries = self.spark.read.parquet(log)
        if names is not None:
            deliveries = deliveries.join(F.broadcast(names), "file_name", "left_semi")
        return ch.latest_chunks(deliveries).select(*ch.CHUNK_KEY, "path", "length", "content", "received_at")


def ingest_chunks_stream(spark: SparkSession, chunks_path: str, work_dir: str) -> DataFrame:
    """Continuous ingest of chunk deliveries into the keyed chunk table."""
    table = ChunkTable(spark, os.path.join(work_dir, "table"))
    deliveries = _stream(spark, chunks_path)
    _run(deliveries.writeStream.foreachBatch(table.upsert), os.path.join(work_dir, "checkpoint"))
    return table.read()


# ---------------------------------------------------------------------------
# throughput meter
# ---------------------------------------------------------------------------


def throughput_meter_stream(spark: SparkSession, ticks_path: str, work_dir: str) -> DataFrame:
    """The half-second meter over decode reports arriving in logged order.

    Reports logged more than 15 minutes after their event are written to
    `work_dir/late`; the others are kept per batch, and the meter is computed
    over everything kept so far.
    """
    ticks = _stream(spark, ticks_path)
    late = F.col("logged_at") > F.col("event_ts") + F.expr(f"INTERVAL {LATE_AFTER}")
    kept_root = os.path.join(work_dir, "kept")
    late_root = os.path.join(work_dir, "late")

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.where(~late).write.mode("overwrite").parquet(f"{kept_root}/batch={batch_id}")
        batch.where(late).write.mode("overwrite").parquet(f"{late_root}/batch={batch_id}")

    _run(ticks.writeStream.foreachBatch(split), os.path.join(work_dir, "checkpoint"))
    kept = spark.read.parquet(kept_root).drop("batch")
    return meter.throughput_meter(kept)


# ---------------------------------------------------------------------------
# transport-stream demultiplexing
# ---------------------------------------------------------------------------


def demux_transport_stream_stream(spark: SparkSession, chunks_path: str, files_path: str, work_dir: str) -> DataFrame:
    """Transport-stream demultiplexing over arriving chunks.

    Chunks are merged into the keyed chunk table as they arrive. After each batch, the
    transport streams it touched are walked again from their chunk table; the bytes of
    other files are left where they are. Each batch
    writes their names and their new output to folders of its own, and of every file the
    output of the last batch that touched it counts. So a redelivery replaces earlier
    output, also where none is left, and a replayed batch rewrites what it wrote. Files
    that are not complete from offset 0 have no output.
    """
    table = ChunkTable(spark, os.path.join(work_dir, "table"))
    out_root, touched_root = os.path.join(work_dir, "out"), os.path.join(work_dir, "touched")
    files = spark.read.parquet(files_path)
    streams = containers.files_of(files, "ts").select("file_name")

    def process(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
        touched = batch.select("file_name").where(F.col("file_name").isNotNull()).distinct()
        rows = demux.demux_transport_stream(table.read(touched.join(streams, "file_name", "left_semi")), files)
        rows.write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")
        touched.write.mode("overwrite").parquet(f"{touched_root}/batch={batch_id}")

    _run(_stream(spark, chunks_path).writeStream.foreachBatch(process), os.path.join(work_dir, "checkpoint"))
    if _status(spark, touched_root) is None:
        return spark.createDataFrame([], "file_name string, offset bigint, es_offset bigint, data binary")
    latest = spark.read.parquet(touched_root).groupBy("file_name").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(out_root).join(latest, ["file_name", "batch"]).select("file_name", "offset", "es_offset", "data")


"""Streaming jobs over the tables read as streams, each in a fresh folder under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwork.session import new_work_dir
from reelwork.sources import table_path
from reelwork.streaming import jobs


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.word_count_stream(spark, table_path(folder, "text_lines"), new_work_dir(spark, "word-count"))


def ingest_chunks_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_chunks_stream(spark, table_path(folder, "media_chunks"), new_work_dir(spark, "chunk-ingest"))


def throughput_meter_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.throughput_meter_stream(spark, table_path(folder, "decode_ticks"), new_work_dir(spark, "meter"))


def demux_transport_stream_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.demux_transport_stream_stream(
        spark, table_path(folder, "media_chunks"), table_path(folder, "media_files"), new_work_dir(spark, "ts-demux")
    )

"""Jobs over container files: transport, program-stream and PVA packets and their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwork.operators import demux, elementary
from reelwork.sources import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "media_chunks"), read_table(spark, folder, "media_files")


def transport_packets(spark: SparkSession, folder: str) -> DataFrame:
    return demux.transport_packets(*_inputs(spark, folder))


def transport_pid_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return demux.transport_pid_inventory(*_inputs(spark, folder))


def program_stream_packets(spark: SparkSession, folder: str) -> DataFrame:
    return demux.program_stream_packets(*_inputs(spark, folder))


def pes_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return demux.pes_timestamps(*_inputs(spark, folder))


def pts_discontinuities(spark: SparkSession, folder: str) -> DataFrame:
    return demux.pts_discontinuities(*_inputs(spark, folder))


def demux_transport_stream(spark: SparkSession, folder: str) -> DataFrame:
    return demux.demux_transport_stream(*_inputs(spark, folder))


def demux_program_stream(spark: SparkSession, folder: str) -> DataFrame:
    return demux.demux_program_stream(*_inputs(spark, folder))


def demux_pva(spark: SparkSession, folder: str) -> DataFrame:
    return demux.demux_pva(*_inputs(spark, folder))


def picture_time_index(spark: SparkSession, folder: str) -> DataFrame:
    return elementary.picture_time_index(*_inputs(spark, folder))


def media_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return elementary.media_inventory(*_inputs(spark, folder))

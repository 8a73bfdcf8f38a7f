"""Jobs over stream headers and legacy header sidecars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwork.operators import headers as hd
from reelwork.operators.scan import materialize
from reelwork.session import new_work_dir
from reelwork.sinks.row_files import write_files
from reelwork.sinks.runs import write_table
from reelwork.sources import read_table


def read_header_sidecars(spark: SparkSession, folder: str) -> DataFrame:
    return hd.read_header_sidecars(read_table(spark, folder, "sidecar_text"))


def header_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return hd.header_descriptions(read_table(spark, folder, "sidecar_text"))


def extract_stream_headers(spark: SparkSession, folder: str) -> DataFrame:
    return hd.extract_stream_headers(read_table(spark, folder, "media_chunks"))


def header_sidecar_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return hd.header_sidecar_mismatch(read_table(spark, folder, "sidecar_text"), read_table(spark, folder, "media_chunks"))


def write_header_sidecars(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Sidecar texts of all stream headers, written as one file each below `target` or a new shared folder."""
    target = target or new_work_dir(spark, "header-sidecars")
    headers = materialize(hd.extract_stream_headers(read_table(spark, folder, "media_chunks")))
    sidecars, unreadable = hd.write_header_sidecars_with_quarantine(headers)
    write_files(sidecars, f"{target}/sidecars", content="body")
    write_table(unreadable, f"{target}/quarantine")
    return sidecars


def chunks_with_headers(spark: SparkSession, folder: str) -> DataFrame:
    return hd.chunks_with_headers(read_table(spark, folder, "media_chunks"), read_table(spark, folder, "sidecar_text"))

"""Readers for the Parquet tables the jobs start from.

Every table lives as `<folder>/<name>.parquet`. Readers only declare the scan;
column pruning and filters are pushed into it by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEDIA_TABLES = (
    "media_files",
    "media_chunks",
    "decoded_frames",
    "sidecar_text",
    "frame_messages",
    "pixel_rows",
    "decode_ticks",
    "text_lines",
    "corruption_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))

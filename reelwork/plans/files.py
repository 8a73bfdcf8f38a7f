"""Jobs over delivered chunks as files: coverage, catalog, re-cutting, the merged chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwork.operators import coverage, raw_files
from reelwork.session import new_work_dir
from reelwork.sinks.row_files import write_files
from reelwork.sinks.runs import write_table
from reelwork.sources import read_table


def file_byte_totals(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.file_byte_totals(read_table(spark, folder, "media_chunks"))


def catalog_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.catalog_reconcile(read_table(spark, folder, "media_files"), read_table(spark, folder, "media_chunks"))


def rechunk_files(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.rechunk_files(read_table(spark, folder, "media_chunks"))


def split_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Fixed-size pieces of all whole files, written as one file each below `target` or a new shared folder."""
    target = target or new_work_dir(spark, "split-files")
    pieces, with_gaps = coverage.split_files_with_quarantine(read_table(spark, folder, "media_chunks"))
    write_files(pieces, f"{target}/pieces", content="content")
    write_table(with_gaps, f"{target}/quarantine")
    return pieces


def ingest_chunks_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.ingest_chunks_upsert(read_table(spark, folder, "media_chunks"))


def raw_file_start_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Start codes of the raw files, which are laid out in a new folder below the shared one."""
    return raw_files.raw_file_start_codes(read_table(spark, folder, "raw_files"), read_table(spark, folder, "media_chunks"), new_work_dir(spark, "raw-files"))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return raw_files.delivery_audit(read_table(spark, folder, "raw_files"), read_table(spark, folder, "media_chunks"))


def decodable_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.decodable_chunks(read_table(spark, folder, "media_chunks"), read_table(spark, folder, "media_files"))

"""Jobs over decoder rate logs and text notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwork.operators import meter, words
from reelwork.sources import read_table


def throughput_meter(spark: SparkSession, folder: str) -> DataFrame:
    return meter.throughput_meter(read_table(spark, folder, "decode_ticks"))


def meter_reports(spark: SparkSession, folder: str) -> DataFrame:
    return meter.meter_reports(read_table(spark, folder, "decode_ticks"))


def run_fps_summary(spark: SparkSession, folder: str) -> DataFrame:
    return meter.run_fps_summary(read_table(spark, folder, "decode_ticks"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(read_table(spark, folder, "text_lines"))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.top_words(read_table(spark, folder, "text_lines"))


def line_budget_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    return words.line_budget_accumulation(read_table(spark, folder, "text_lines"))

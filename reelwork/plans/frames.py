"""Jobs over decoder display events and stored frame messages.

Jobs with a `target` write their output there, or else in a new folder below the shared one:
the latest run in `messages` or `images`, and what was set aside in `quarantine`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwork.functions.binary import pack_label
from reelwork.operators import frames as fr
from reelwork.operators import headers as hd
from reelwork.operators import messages as msg
from reelwork.operators.scan import materialize
from reelwork.session import new_work_dir
from reelwork.sinks.files import write_keyed_parts
from reelwork.sinks.row_files import write_files
from reelwork.sinks.runs import write_table
from reelwork.sources import read_table


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "decoded_frames")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frame_messages")


def frame_sampling(spark: SparkSession, folder: str) -> DataFrame:
    return fr.frame_sampling(_frames(spark, folder))


def frame_budget_admission(spark: SparkSession, folder: str) -> DataFrame:
    return fr.frame_budget_admission(_frames(spark, folder))


def decode_counters(spark: SparkSession, folder: str) -> DataFrame:
    return fr.decode_counters(_frames(spark, folder))


def chunk_frame_blobs(spark: SparkSession, folder: str) -> DataFrame:
    return fr.chunk_frame_blobs(_frames(spark, folder))


def frame_slices_from_blobs(spark: SparkSession, folder: str) -> DataFrame:
    return fr.frame_slices_from_blobs(_frames(spark, folder))


def first_frames_per_chunk(spark: SparkSession, folder: str) -> DataFrame:
    return fr.first_frames_per_chunk(_frames(spark, folder))


def duplicate_frame_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return fr.duplicate_frame_payloads(_frames(spark, folder))


def frame_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return fr.frame_size_quantiles(_frames(spark, folder))


def pack_frame_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.pack_frame_messages(_frames(spark, folder))


def unpack_frame_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.unpack_frame_messages(_messages(spark, folder))


def regroup_messages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Messages in 8 parts by key, written as sequence files."""
    target = target or new_work_dir(spark, "regrouped-messages")
    grouped = msg.regroup_messages(_messages(spark, folder))
    write_keyed_parts(grouped.withColumn("value", pack_label("label", "image")), f"{target}/messages", msg.REDUCERS)
    write_table(msg.split_messages(_messages(spark, folder))[1], f"{target}/quarantine")
    return grouped


def messages_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return msg.messages_per_key(_messages(spark, folder))


def approx_distinct_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    return msg.approx_distinct_message_keys(_messages(spark, folder))


def export_frames(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """A window of each sequence file's messages, written as one image file each."""
    target = target or new_work_dir(spark, "exported-frames")
    images, short = msg.export_window(_messages(spark, folder))
    write_files(images, f"{target}/images", content="image")
    write_table(short, f"{target}/quarantine")
    return images


def extract_frames(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Messages of the frames kept from decoding, written as sequence files in 8 parts by key, sorted by label."""
    target = target or new_work_dir(spark, "extracted-frames")
    headers = hd.read_header_sidecars(read_table(spark, folder, "sidecar_text"))
    messages, without_header = msg.extract_frames_with_quarantine(_frames(spark, folder), headers)
    messages = materialize(messages)
    write_keyed_parts(msg.in_parts(messages.select("key", "frame_label", "value"), ["frame_label"]), f"{target}/messages", msg.REDUCERS)
    write_table(without_header, f"{target}/quarantine")
    return messages


def sequence_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return msg.sequence_file_roundtrip(_messages(spark, folder), new_work_dir(spark, "sequence-files"))

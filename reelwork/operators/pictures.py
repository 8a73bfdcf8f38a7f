"""Coded pictures and sequence headers of streams, and pictures that a decoder left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwork.functions.binary import be_uint, bits, byte_at
from reelwork.operators.chunks import framed_chunks, with_code_context
from reelwork.operators.codes import scan_codes, start_code_index
from reelwork.operators.coverage import catalog_reconcile
from reelwork.operators.headers import decode_sequence_pair
from reelwork.operators.scan import exclusive_scan, exclusive_scans, materialize
from reelwork.operators.syntax import CODING_TYPE_NAMES, PICTURE_START, SEQUENCE_END, SEQUENCE_HEADER

EXTENSION = 0xB5
SEQUENCE_EXTENSION_ID = 1
PICTURE_EXTENSION_ID = 8
FRAME_SIZES = ["width", "height", "chroma_width", "chroma_height"]


def sequence_changes(chunks: DataFrame) -> DataFrame:
    """Every sequence header with its extension as new, repeated or modified: (file_name, offset, state, invalid).

    A header is new when it is the file's first or follows an end code. `invalid` marks
    modified headers after which the first header no longer serves to decode later
    chunks, as frame size, chroma size or the low-delay flag differ.
    """
    codes = scan_codes(framed_chunks(chunks), after_bytes=18)
    extended = (F.octet_length("after") == 18) & (F.substring("after", 9, 4) == F.unhex(F.lit("000001B5"))) & (F.shiftright(byte_at("after", 12), 4) == SEQUENCE_EXTENSION_ID)
    header = (F.col("code") == SEQUENCE_HEADER) & extended
    after = F.col("after")
    sizes = decode_sequence_pair(after)
    # all bits but markers and those that announce quantiser matrices
    fields = F.struct(
        be_uint(after, 0, 4).alias("head"),
        be_uint(after, 4, 4).bitwiseAND(F.lit(~(1 << 13 | 3) & 0xFFFFFFFF)).alias("tail"),
        F.shiftright(be_uint(after, 12, 4), 1).alias("extension"),
        be_uint(after, 16, 2).alias("extension_tail"),
    )
    decoding = F.struct(bits(be_uint(after, 16, 2), 16, 8, 1).alias("low_delay"), *[sizes[name].alias(name) for name in FRAME_SIZES])
    rows = codes.where(header | (F.col("code") == SEQUENCE_END)).select(
        "file_name", "offset", F.struct(F.when(header, fields).alias("fields"), F.when(header, decoding).alias("decoding")).alias("now")
    )
    rows = exclusive_scan(materialize(rows), ["file_name"], "offset", "now", "last", "before").where("now.fields is not null")
    state = F.when(F.col("before.fields").isNull(), "SEQUENCE").when(F.col("before.fields") == F.col("now.fields"), "SEQUENCE_REPEATED").otherwise("SEQUENCE_MODIFIED")
    invalid = (state == "SEQUENCE_MODIFIED") & (F.col("before.decoding") != F.col("now.decoding"))
    return rows.select("file_name", "offset", state.alias("state"), F.coalesce(invalid, F.lit(False)).alias("invalid"))


def coded_pictures(chunks: DataFrame) -> DataFrame:
    """Every picture header with its type, time reference, and what its coding extension says of fields.

    The extension must be the next start code after the header with no byte missing
    between them; other pictures have nulls. In a row of field pictures every second one is a second field.
    """
    codes = scan_codes(with_code_context(framed_chunks(chunks)), passthrough=("next_code_after",), after_bytes=5)
    code, after, size = F.col("code"), F.col("after"), F.octet_length("after")
    extension_id = F.when(code == EXTENSION, F.shiftright(byte_at("after", 0), 4))
    picture = (code == PICTURE_START) & (size >= 4)
    sequence = (extension_id == SEQUENCE_EXTENSION_ID) & (size >= 2)
    found = materialize(
        codes.where(picture | sequence | ((extension_id == PICTURE_EXTENSION_ID) & (size >= 5))).select(
            "file_name", "offset", "after", picture.alias("is_picture"), F.coalesce("next_local", "next_code_after").alias("next_code"),
            F.when(sequence, byte_at("after", 1).bitwiseAND(8) != 0).alias("progressive_sequence"),
        )
    )
    extensions = found.where("not is_picture and progressive_sequence is null").select("file_name", F.col("offset").alias("next_code"), F.col("after").alias("extension"))
    rows = found.where("is_picture or progressive_sequence is not null").join(extensions, ["file_name", "next_code"], "left")
    ext = F.when(F.col("is_picture"), F.col("extension"))
    structure = byte_at(ext, 2).bitwiseAND(3)
    rows = rows.select(
        "file_name", "offset", "is_picture", "progressive_sequence",
        F.shiftright(be_uint(after, 0, 2), 6).cast("int").alias("temporal_reference"),
        F.element_at(F.array(*[F.lit(n) for n in CODING_TYPE_NAMES]), F.shiftright(byte_at(after, 1), 3).bitwiseAND(7).cast("int") + 1).alias("coding_type"),
        (byte_at(ext, 4).bitwiseAND(0x80) != 0).alias("progressive"),
        (byte_at(ext, 3).bitwiseAND(0x80) != 0).alias("top_field_first"),
        (byte_at(ext, 3).bitwiseAND(2) != 0).alias("repeat_first_field"),
        F.coalesce(structure.isin(1, 2), F.lit(False)).alias("is_field"),
    )
    before = [(F.col("is_picture").cast("int"), "sum", "pictures_before"), ("progressive_sequence", "last", "in_progressive")]
    rows = exclusive_scans(materialize(rows), ["file_name"], "offset", before).where("is_picture")
    rows = rows.withColumn("number", F.coalesce("pictures_before", F.lit(0)) + 1)
    rows = exclusive_scan(materialize(rows), ["file_name"], "offset", F.when(~F.col("is_field"), F.col("number")), "last", "last_frame")
    in_row = F.col("number") - F.coalesce("last_frame", F.lit(0))
    repeat = F.col("repeat_first_field")
    fields = (
        F.when(F.col("progressive").isNull(), None)
        .when(F.col("is_field"), 1)
        .when(F.col("in_progressive"), F.when(~repeat, 2).when(F.col("top_field_first"), 6).otherwise(4))
        .otherwise(F.when(repeat, 3).otherwise(2))
    )
    return rows.select(
        "file_name", "offset", "coding_type", "temporal_reference", "progressive", "top_field_first",
        fields.cast("int").alias("fields"), (F.col("is_field") & (in_row % 2 == 0)).alias("second_field"),
    )


def undecoded_pictures(files: DataFrame, chunks: DataFrame, frames: DataFrame) -> DataFrame:
    """Pictures of elementary streams without a decoded image, and decoder events where no picture starts: (file_name, offset, problem)."""
    streams = catalog_reconcile(files, chunks).where("container = 'es'").select(F.col("name").alias("file_name"))
    pictures = start_code_index(chunks.join(streams, "file_name", "left_semi")).where(F.col("code") == PICTURE_START)
    pictures = pictures.select("file_name", "offset", F.lit(True).alias("coded")).distinct()
    events = frames.join(streams, "file_name", "left_semi").groupBy("file_name", "offset").agg(F.max(F.col("payload").isNotNull()).alias("has_image"))
    problem = F.when(F.col("coded").isNull(), "no_picture").when(F.col("has_image").isNull(), "not_decoded").when(~F.col("has_image"), "no_image")
    return pictures.join(events, ["file_name", "offset"], "full").select("file_name", "offset", problem.alias("problem")).where("problem is not null")

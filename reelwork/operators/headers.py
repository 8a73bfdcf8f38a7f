"""Stream headers: the 18-field sequence header per file, legacy sidecar texts, descriptions.

Field layout and constants follow the published MPEG-2 video standard
(ISO/IEC 13818-2): sequence header, sequence extension and frame-rate codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwork.functions.binary import be_uint, bits, byte_at
from reelwork.operators.chunks import latest_chunks, latest_lengths
from reelwork.operators.codes import scan_codes

# The 18 header fields, in the order the decoder writes and reads them.
HEADER_FIELDS = [
    "width",
    "height",
    "chroma_width",
    "chroma_height",
    "byte_rate",
    "vbv_buffer_size",
    "flags",
    "picture_width",
    "picture_height",
    "display_width",
    "display_height",
    "pixel_width",
    "pixel_height",
    "frame_period",
    "profile_level_id",
    "colour_primaries",
    "transfer_characteristics",
    "matrix_coefficients",
]
SHORT_FIELDS = HEADER_FIELDS[-4:]
# Fields a sequence header and its extension fix; the rest are decoder-defined.
STREAM_FIXED_FIELDS = [f for f in HEADER_FIELDS if f not in ("flags", "pixel_width", "pixel_height")]

# 27 MHz clock ticks per frame for frame_rate_code 1..8 (23.976, 24, 25, 29.97, 30, 50, 59.94, 60 Hz).
FRAME_PERIODS = {1: 1126125, 2: 1125000, 3: 1080000, 4: 900900, 5: 900000, 6: 540000, 7: 450450, 8: 450000}
CLOCK_HZ = 27_000_000

# Sequence flag bits: MPEG-2 stream, constrained parameters, progressive sequence, low delay;
# bits 5-7 hold the video format, 5 ("unspecified") when no display extension is present.
FLAG_WORDS = [("MPEG2", 1), ("CONST", 2), ("PROG", 4), ("LOWDELAY", 8)]
VIDEO_FORMAT_UNSPECIFIED = 5 << 5

# Profile and level names for profile_and_level_indication (escape bit clear), and the
# escape table of 4:2:2 and multi-view profiles.
PROFILE_NAMES = ["HP", "Spatial", "SNR", "MP", "SP"]
LEVEL_NAMES = ["HL", "H-14", "ML", "LL"]
ESCAPE_PROFILES = {0x82: "422@HL", 0x85: "422@ML", 0x8A: "MV@HL", 0x8B: "MV@H-14", 0x8D: "MV@ML", 0x8E: "MV@LL"}


# ---------------------------------------------------------------------------
# legacy sidecar text
# ---------------------------------------------------------------------------


def _strip_controls(c: Column) -> Column:
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def parse_sidecars(sidecars: DataFrame) -> DataFrame:
    """Every sidecar row with its 18 parsed values and `ok` (all 18 parse and fit).

    The first 18 lines are parsed by one array expression, so a filter on `ok`
    pushed towards the scan repeats the parse once rather than per field.
    """
    n = len(HEADER_FIELDS)
    short_from = n - len(SHORT_FIELDS)
    lines = F.slice(F.split(F.col("body"), r"\r\n|\r|\n"), 1, n)

    def parse(t: Column) -> Column:
        text = _strip_controls(t)
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))

    def fits(x: Column, i: Column) -> Column:
        short = i >= short_from
        lo = F.when(short, F.lit(-(1 << 15))).otherwise(F.lit(-(1 << 31)))
        hi = F.when(short, F.lit((1 << 15) - 1)).otherwise(F.lit((1 << 31) - 1))
        return x.isNotNull() & x.between(lo, hi)

    parsed = sidecars.select("file_name", "sidecar_path", "written_at", F.transform(lines, parse).alias("_nums"))
    ok = (F.size("_nums") == n) & F.forall(F.transform("_nums", fits), lambda b: b)
    values = [
        F.element_at("_nums", i + 1).cast("smallint" if name in SHORT_FIELDS else "int").alias(name)
        for i, name in enumerate(HEADER_FIELDS)
    ]
    return parsed.select("file_name", "sidecar_path", "written_at", F.coalesce(ok, F.lit(False)).alias("ok"), *values)


def read_header_sidecars_with_quarantine(sidecars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one header row per file from its latest parsable sidecar, malformed sidecars with their path)."""
    parsed = parse_sidecars(sidecars)
    good = parsed.where("ok")
    bad = parsed.where("not ok").select("file_name", "sidecar_path", "written_at")
    best = good.groupBy("file_name").agg(F.max(F.struct("written_at", "sidecar_path", *HEADER_FIELDS)).alias("b"))
    return best.select("file_name", *[F.col(f"b.{f}").alias(f) for f in HEADER_FIELDS]), bad


def read_header_sidecars(sidecars: DataFrame) -> DataFrame:
    return read_header_sidecars_with_quarantine(sidecars)[0]


def sidecar_body(headers: DataFrame) -> Column:
    """Length-prefixed legacy form: per field 00, text length, decimal text, 00 01 0A."""
    parts = []
    for name in HEADER_FIELDS:
        text = F.col(name).cast("string")
        parts.append(
            F.concat(
                F.unhex(F.lit("00")),
                F.unhex(F.lpad(F.hex(F.length(text)), 2, "0")),
                F.encode(text, "US-ASCII"),
                F.unhex(F.lit("00010A")),
            )
        )
    return F.concat(*parts)


def write_header_sidecars_with_quarantine(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sidecar name and body per file, files whose values would break old readers).

    A 10-character value writes the length byte 0x0A, a line feed, which old
    readers split on; such files are set aside.
    """
    breaks = reduce(lambda a, b: a | b, [F.length(F.col(f).cast("string")) == 10 for f in HEADER_FIELDS])
    flagged = headers.withColumn("_breaks", breaks)
    good = flagged.where("not _breaks").select(
        "file_name",
        F.concat("file_name", F.lit("_sequence_info.txt")).alias("name"),
        sidecar_body(headers).alias("body"),
    )
    return good, flagged.where("_breaks").drop("_breaks")


# ---------------------------------------------------------------------------
# headers decoded from the stream
# ---------------------------------------------------------------------------


def _frame_period(code: Column, ext_n: Column, ext_d: Column) -> Column:
    base = F.lit(None).cast("bigint")
    for c, p in FRAME_PERIODS.items():
        base = F.when(code == c, F.lit(p).cast("bigint")).otherwise(base)
    return (base * (ext_d + 1) / (ext_n + 1)).cast("bigint").cast("int")


def _gcd(a: Column, b: Column, steps: int = 64) -> Column:
    """Greatest common divisor by Euclid's steps, folded over a fixed-length sequence."""
    init = F.struct(a.cast("bigint").alias("x"), b.cast("bigint").alias("y"))

    def step(acc, _):
        nxt = F.struct(acc["y"].alias("x"), F.pmod(acc["x"], acc["y"]).alias("y"))
        return F.when(acc["y"] == 0, acc).otherwise(nxt)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["x"])


def decode_sequence_pair(after: Column) -> dict[str, Column]:
    """Fields of a sequence header whose extension follows right after its 8 bytes.

    `after` holds the bytes after 00 00 01 B3: 8 header bytes, 00 00 01 B5, 6 extension bytes.
    """
    hi = be_uint(after, 0, 4)
    lo = be_uint(after, 4, 4)
    ext = be_uint(after, 12, 4)
    ext2 = be_uint(after, 16, 2)
    h_size = bits(hi, 32, 0, 12)
    v_size = bits(hi, 32, 12, 12)
    aspect = bits(hi, 32, 24, 4)
    rate_code = bits(hi, 32, 28, 4)
    bit_rate = bits(lo, 32, 0, 18)
    vbv = bits(lo, 32, 19, 10)
    constrained = bits(lo, 32, 29, 1)
    profile = bits(ext, 32, 4, 8)
    progressive = bits(ext, 32, 12, 1)
    chroma = bits(ext, 32, 13, 2)
    h_ext = bits(ext, 32, 15, 2)
    v_ext = bits(ext, 32, 17, 2)
    low_delay = bits(ext2, 16, 8, 1)
    rate_n = bits(ext2, 16, 9, 2)
    rate_d = bits(ext2, 16, 11, 5)
    coded_w = F.shiftleft(h_ext, 12).bitwiseOR(h_size)
    coded_h = F.shiftleft(v_ext, 12).bitwiseOR(v_size)
    width = F.shiftleft(F.shiftright(coded_w + 15, 4), 4)
    height = F.when(
        progressive == 1, F.shiftleft(F.shiftright(coded_h + 15, 4), 4)
    ).otherwise(F.shiftleft(F.shiftright(coded_h + 31, 5), 5))
    chroma_w = F.when(chroma < 3, F.shiftright(width, 1)).otherwise(width)
    chroma_h = F.when(chroma == 1, F.shiftright(height, 1)).otherwise(height)
    flags = (
        F.lit(1 | VIDEO_FORMAT_UNSPECIFIED)
        .bitwiseOR(F.shiftleft(constrained, 1))
        .bitwiseOR(F.shiftleft(progressive, 2))
        .bitwiseOR(F.shiftleft(low_delay, 3))
    )
    # Pixel aspect from the display aspect code: 1 square, 2 4:3, 3 16:9, 4 2.21:1.
    dar_w = F.when(aspect == 2, 4).when(aspect == 3, 16).when(aspect == 4, 221).otherwise(0)
    dar_h = F.when(aspect == 2, 3).when(aspect == 3, 9).when(aspect == 4, 100).otherwise(0)
    pw = dar_w.cast("bigint") * coded_h
    ph = dar_h.cast("bigint") * coded_w
    g = _gcd(pw, ph)
    pixel_w = F.when(aspect == 1, 1).when(g > 0, (pw / g).cast("int")).otherwise(0)
    pixel_h = F.when(aspect == 1, 1).when(g > 0, (ph / g).cast("int")).otherwise(0)
    return {
        "width": width.cast("int"),
        "height": height.cast("int"),
        "chroma_width": chroma_w.cast("int"),
        "chroma_height": chroma_h.cast("int"),
        "byte_rate": (bit_rate * 50).cast("int"),
        "vbv_buffer_size": (vbv * 2048).cast("int"),
        "flags": flags.cast("int"),
        "picture_width": coded_w.cast("int"),
        "picture_height": coded_h.cast("int"),
        "display_width": coded_w.cast("int"),
        "display_height": coded_h.cast("int"),
        "pixel_width": pixel_w.cast("int"),
        "pixel_height": pixel_h.cast("int"),
        "frame_period": _frame_period(rate_code, rate_n, rate_d),
        "profile_level_id": profile.cast("smallint"),
        "colour_primaries": F.lit(0).cast("smallint"),
        "transfer_characteristics": F.lit(0).cast("smallint"),
        "matrix_coefficients": F.lit(0).cast("smallint"),
    }


def first_chunks(chunks: DataFrame) -> DataFrame:
    """The latest delivery of each file's chunk at offset 0 (the filter reaches the scan)."""
    return latest_chunks(chunks.where(F.col("start") == 0))


def extract_stream_headers_with_quarantine(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(18 header fields per file from its first chunk, files without a usable header there)."""
    first = first_chunks(chunks).withColumn("ahead", F.lit(b"").cast("binary"))
    codes = scan_codes(first, after_bytes=18).where(F.col("code") == 0xB3)
    pair = (
        (F.substring("after", 9, 4) == F.unhex(F.lit("000001B5")))
        & (F.shiftright(byte_at("after", 12), 4) == 1)
        & (F.octet_length("after") == 18)
    )
    found = codes.where(pair).groupBy("file_name").agg(F.min(F.struct("offset", "after")).alias("h"))
    fields = decode_sequence_pair(F.col("h.after"))
    headers = found.select("file_name", *[fields[f].alias(f) for f in HEADER_FIELDS])
    missing = first.select("file_name").join(headers.select("file_name"), "file_name", "left_anti")
    return headers, missing


def extract_stream_headers(chunks: DataFrame) -> DataFrame:
    return extract_stream_headers_with_quarantine(chunks)[0]


def header_sidecar_mismatch(sidecars: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compare sidecar headers with headers decoded from each file's first chunk."""
    left = read_header_sidecars(sidecars).select("file_name", F.struct(*STREAM_FIXED_FIELDS).alias("s"))
    right = extract_stream_headers(chunks).select("file_name", F.struct(*STREAM_FIXED_FIELDS).alias("h"))
    both = left.join(right, "file_name", "full")
    diff = F.filter(
        F.array(*[F.when(~F.col(f"s.{f}").eqNullSafe(F.col(f"h.{f}")), F.lit(f)) for f in STREAM_FIXED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("s").isNull(), "no_sidecar")
        .when(F.col("h").isNull(), "no_stream_header")
        .when(F.size(diff) == 0, "match")
        .otherwise("differs")
    )
    return both.select(
        "file_name",
        status.alias("status"),
        F.when(status == "differs", diff).otherwise(F.array().cast("array<string>")).alias("diff_fields"),
    )


# ---------------------------------------------------------------------------
# readable descriptions
# ---------------------------------------------------------------------------


def fps_text(period: Column) -> Column:
    """27 MHz / period: whole numbers without decimals, else two decimals rounded half-even."""
    p = period.cast("bigint")
    clock = F.lit(CLOCK_HZ).cast("bigint")
    exact = clock.cast("decimal(20,0)") / p.cast("decimal(20,0)")
    return F.when(F.pmod(clock, p) == 0, F.format_string("%d", (clock / p).cast("bigint"))).otherwise(F.format_string("%.2f", F.bround(exact, 2).cast("double")))


def profile_text(profile: Column, flags: Column) -> Column:
    p = profile.cast("int")
    low = p.bitwiseAND(15)
    named = (p >= 0x10) & (p < 0x60) & (F.pmod(p, F.lit(2)) == 0) & (low >= 4) & (low <= 10)
    prof = F.element_at(F.array(*[F.lit(x) for x in PROFILE_NAMES]), F.shiftright(p, 4))
    level = F.element_at(F.array(*[F.lit(x) for x in LEVEL_NAMES]), F.shiftright(low - 4, 1) + 1)
    escape = F.create_map(*[x for k, v in ESCAPE_PROFILES.items() for x in (F.lit(k), F.lit(v))])
    return (
        F.when(named, F.concat(prof, F.lit("@"), level))
        .when((p >= 0x82) & (p <= 0x8E) & F.element_at(escape, p).isNotNull(), F.element_at(escape, p))
        .when(flags.bitwiseAND(1) != 0, F.concat(F.lit("profile "), F.lower(F.lpad(F.hex(p), 2, "0"))))
    )


def flag_words(flags: Column, words: list[tuple[str, int]] = FLAG_WORDS) -> Column:
    return F.filter(
        F.array(*[F.when(flags.bitwiseAND(bit) != 0, F.lit(w)) for w, bit in words]), lambda x: x.isNotNull()
    )


def header_descriptions_with_quarantine(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = F.col("frame_period") > 0
    good = headers.where(ok)
    chroma = (
        F.when(F.col("chroma_height") < F.col("height"), "4:2:0")
        .when(F.col("chroma_width") < F.col("width"), "4:2:2")
        .otherwise("4:4:4")
    )
    out = good.select(
        "file_name",
        fps_text(F.col("frame_period")).alias("fps"),
        profile_text(F.col("profile_level_id"), F.col("flags")).alias("profile"),
        flag_words(F.col("flags")).alias("flag_words"),
        chroma.alias("chroma"),
    )
    return out, headers.where(~ok | F.col("frame_period").isNull())


def header_descriptions(sidecars: DataFrame) -> DataFrame:
    return header_descriptions_with_quarantine(read_header_sidecars(sidecars))[0]


def chunks_with_headers(chunks: DataFrame, sidecars: DataFrame, divisor: int = 64 * 1024 * 1024) -> DataFrame:
    """Each latest chunk with its chunk id and, when its file has a header, width, height, frame period."""
    kept = latest_lengths(chunks)
    heads = read_header_sidecars(sidecars).select("file_name", "width", "height", "frame_period")
    joined = kept.join(heads.withColumn("_h", F.lit(True)), "file_name", "left")
    return joined.select(
        "file_name",
        "start",
        "length",
        F.expr(f"start div {int(divisor)}").alias("chunk_id"),
        F.coalesce("_h", F.lit(False)).alias("has_header"),
        "width",
        "height",
        "frame_period",
    )

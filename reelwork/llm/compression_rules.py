"""Quality rules for texts: counts of words, symbols and repeats, and bands of compression ratios.

A text is rejected when zstandard shrinks it far more (repetitive) or far less
(incompressible) than prose of its length, either as a whole or in most of its
fixed-size chunks. The limits depend on the length, as short texts compress less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelwork.llm.text_arrays import strings

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Allowed ratios (bytes over compressed bytes) of texts from `min_bytes` bytes on."""

    min_bytes: int
    lowest: float
    highest: float


#: Prose of separate words packs to a ratio near 1.6 at 256 bytes, 2 at 1 KB, 2.2 at 4 KB and 2.4 at 16 KB.
#: The limits lie a tenth or so below, where random letters and digits are, and a third above, which
#: legal texts stay below and a text reaches when about a quarter of it repeats.
BANDS = (
    Band(0, 0.0, 2.1),
    Band(256, 1.35, 2.15),
    Band(512, 1.45, 2.35),
    Band(1024, 1.7, 2.6),
    Band(2048, 1.88, 2.8),
    Band(4096, 1.98, 2.95),
    Band(8192, 2.05, 3.05),
    Band(16384, 2.15, 3.2),
    Band(65536, 2.15, 3.7),
)
CHUNK_BYTES = 4096
MOST_BAD_CHUNKS = 0.5
MIN_WORDS = 50
MOST_REPEATED = 0.5

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("bad_chunks", T.DoubleType()),
]


def repeated_words(words: list[bytes]) -> int:
    """Words inside some window of three words that occurs twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for window in windows:
        (twice if window in seen else seen).add(window)
    count = end = 0
    for i, window in enumerate(windows):
        if window in twice:
            count += i + 3 - max(i, end)
            end = i + 3
    return count


def duplicate_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def in_band(size: int, packed: int, bands: tuple[Band, ...] = BANDS) -> bool:
    band = max((b for b in bands if b.min_bytes <= size), key=lambda b: b.min_bytes)
    return band.lowest <= size / packed <= band.highest


def judge(text: str, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of FIELDS for one text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeated > MOST_REPEATED * len(words)
    packed = len(packer.compress(data))
    chunks = [data[k : k + CHUNK_BYTES] for k in range(0, len(data), CHUNK_BYTES)]
    bad = sum(len(c) for c in chunks if not in_band(len(c), len(packer.compress(c)))) / len(data) if len(chunks) > 1 else 0.0
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, SPACES))),
        len(data) - len(data.translate(None, SYMBOLS)),
        duplicate_lines(data),
        repeated,
        failed,
        not failed and in_band(len(data), packed) and bad <= MOST_BAD_CHUNKS,
        len(data) / packed,
        bad,
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """Add the columns of FIELDS to documents, replacing input columns of these names.

    All rows stay. A null text counts as empty: no words, so it fails the base rules.
    """
    kept = docs.drop(*[f.name for f in FIELDS])
    at = [c.lower() for c in kept.columns].index("text")
    types = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.float64(), pa.float64()]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [judge(text, packer) for text in strings(batch.column(at))]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *[f.name for f in FIELDS]])

    return kept.mapInArrow(rate, T.StructType([*kept.schema.fields, *FIELDS]))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")

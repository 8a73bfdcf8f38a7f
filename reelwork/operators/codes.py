"""Start-code index, per-code histogram and section map over chunked files.

A start code is the byte pattern 00 00 01 xx. Each chunk searches its own
bytes plus a short read-ahead from the next contiguous chunk, and reports only
codes that begin inside itself, so a code across a chunk boundary is found
exactly once and the result does not depend on the chunk size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.functions.slices import map_slices
from reelwork.operators.chunks import code_positions, framed_chunks, with_code_context

AFTER_BYTES = 8

CODE_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("chunk_start", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("after", T.BinaryType()),
    T.StructField("next_local", T.LongType()),
]


def _scan_batches(passthrough: list[str], after_bytes: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cols: dict[str, list] = {f.name: [] for f in CODE_FIELDS}
            extra: dict[str, list] = {c: [] for c in passthrough}
            for row in pdf.itertuples(index=False):
                body = bytes(row.content)
                buf = np.frombuffer(body + bytes(row.ahead or b""), dtype=np.uint8)
                pos = code_positions(buf, len(body))
                if pos.size == 0:
                    continue
                start = int(row.start)
                n = buf.shape[0]
                raw = buf.tobytes()
                nxt = np.append(pos[1:] + start, -1)
                for i, p in enumerate(pos.tolist()):
                    cols["file_name"].append(row.file_name)
                    cols["chunk_start"].append(start)
                    cols["offset"].append(start + p)
                    cols["code"].append(int(buf[p + 3]))
                    cols["after"].append(raw[p + 4 : min(n, p + 4 + after_bytes)])
                    cols["next_local"].append(int(nxt[i]) if nxt[i] >= 0 else None)
                for c in passthrough:
                    extra[c].extend([getattr(row, c)] * pos.size)
            out = pd.DataFrame(cols)
            out["next_local"] = out["next_local"].astype("Int64")
            for c in passthrough:
                out[c] = extra[c]
            yield out

    return scan


def scan_codes(framed: DataFrame, passthrough: tuple[str, ...] = (), after_bytes: int = AFTER_BYTES) -> DataFrame:
    """One row per start code owned by a chunk of `framed` (latest chunks with layout).

    `after` holds up to `after_bytes` bytes that follow the code without a missing
    range; `next_local` is the next code of the same chunk, null for its last one.
    """
    fields = list(CODE_FIELDS) + [framed.schema[c] for c in passthrough]
    needed = ["file_name", "start", "content", "ahead", *passthrough]
    return map_slices(framed.select(*needed), _scan_batches(list(passthrough), after_bytes), T.StructType(fields))


def start_code_index(chunks: DataFrame) -> DataFrame:
    """Every 00 00 01 xx with its file offset: (file_name, offset, code)."""
    return scan_codes(framed_chunks(chunks)).select("file_name", "offset", "code")


def start_code_histogram(chunks: DataFrame) -> DataFrame:
    """Per file and code value: count and first and last offsets."""
    return (
        start_code_index(chunks)
        .groupBy("file_name", "code")
        .agg(
            F.count("*").alias("n"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def section_rows(chunks: DataFrame) -> DataFrame:
    """Codes with the section code and length, keeping the owning chunk for later joins.

    section = (code << 4) | (next byte >> 4), null when that byte is missing.
    length runs to the next code of the file, or to the end of the contiguous
    run when no code follows before a missing range.
    """
    framed = with_code_context(framed_chunks(chunks))
    codes = scan_codes(framed, passthrough=("next_code_after", "run_end"))
    nxt = F.coalesce("next_local", "next_code_after", "run_end")
    first_after = F.conv(F.hex(F.substring("after", 1, 1)), 16, 10).cast("int")
    return codes.select(
        "file_name",
        "chunk_start",
        "offset",
        "code",
        F.when(F.octet_length("after") >= 1, F.shiftleft("code", 4).bitwiseOR(F.shiftright(first_after, 4))).alias(
            "section"
        ),
        (nxt - F.col("offset")).alias("length"),
    )


def section_map(chunks: DataFrame) -> DataFrame:
    """Sections from one start code to the next: (file_name, offset, code, section, length)."""
    return section_rows(chunks).select("file_name", "offset", "code", "section", "length")

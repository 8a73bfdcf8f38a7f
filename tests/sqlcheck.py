"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "media_files", "media_chunks", "decoded_frames", "sidecar_text", "frame_messages",
    "pixel_rows", "decode_ticks", "text_lines", "corruption_rules",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_rows, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows), key=repr)


def compare(spark_df, con, sql: str) -> tuple[list, list]:
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = rows_of([dict(zip(names, r)) for r in res.fetchall()], cols)
    return got, want

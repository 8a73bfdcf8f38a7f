"""Plain-Python versions of the byte jobs, used as the expected answers in tests.

They rebuild each file from its latest chunks and walk the bytes one by one,
which is slow but obviously right on the small test tables.
"""

from __future__ import annotations

import pandas as pd


def latest(chunks: pd.DataFrame) -> pd.DataFrame:
    c = chunks.dropna(subset=["file_name", "start", "content"]).copy()
    c["content"] = c["content"].map(bytes)
    c = c.sort_values(["file_name", "start", "received_at", "content"])
    return c.groupby(["file_name", "start"], as_index=False).tail(1).sort_values(["file_name", "start"])


def runs(chunks: pd.DataFrame) -> dict[str, list[tuple[int, bytes]]]:
    """Per file, contiguous runs as (run start offset, bytes)."""
    out: dict[str, list[tuple[int, bytes]]] = {}
    for name, g in latest(chunks).groupby("file_name"):
        pieces: list[tuple[int, bytearray]] = []
        end = None
        for start, body in zip(g["start"], g["content"]):
            if end is not None and start == end:
                pieces[-1][1].extend(body)
            else:
                pieces.append((int(start), bytearray(body)))
            end = int(start) + len(body)
        out[name] = [(s, bytes(b)) for s, b in pieces]
    return out


def whole_files(chunks: pd.DataFrame) -> dict[str, bytes]:
    """Files that are one run from offset 0."""
    return {n: r[0][1] for n, r in runs(chunks).items() if len(r) == 1 and r[0][0] == 0}


def codes(chunks: pd.DataFrame) -> list[tuple[str, int, int]]:
    rows = []
    for name, rs in runs(chunks).items():
        for s, b in rs:
            for i in range(len(b) - 3):
                if b[i] == 0 and b[i + 1] == 0 and b[i + 2] == 1:
                    rows.append((name, s + i, b[i + 3]))
    return rows


def ts_walk(data: bytes) -> list[tuple[int, int, bytes | None]]:
    """(offset, skipped, payload) of every transport packet, walking byte by byte."""
    out = []
    p = 0
    skipped = 0
    while p < len(data):
        if data[p] != 0x47:
            p += 1
            skipped += 1
            continue
        if p + 188 > len(data):
            break
        pkt = data[p : p + 188]
        payload = None
        if pkt[3] & 0x10:
            lo = 5 + pkt[4] if pkt[3] & 0x20 else 4
            if lo <= 188:
                payload = pkt[lo:]
        out.append((p, skipped, payload))
        skipped = 0
        p += 188
    return out


def ps_walk(data: bytes, wanted=lambda sid: 0xE0 <= sid <= 0xEF) -> list[tuple[int, int, int, int, bytes]]:
    """(offset, code, size, junk, data) per walk step that finds a start code."""
    out = []
    p = 0
    junk = 0
    n = len(data)

    def at(i):
        return data[i] if i < n else 0

    while p < n:
        if not (p + 4 <= n and data[p] == 0 and data[p + 1] == 0 and data[p + 2] == 1):
            p += 1
            junk += 1
            continue
        code = data[p + 3]
        if code == 0xB9:
            out.append((p, code, 4, junk, b""))
            break
        if code == 0xBA:
            b4 = at(p + 4)
            size = 14 + (at(p + 13) & 7) if b4 & 0xC0 == 0x40 else (12 if b4 & 0xF0 == 0x20 else 5)
            out.append((p, code, size, junk, b""))
        elif code < 0xB9:
            size = 4
            out.append((p, code, size, junk, b""))
        else:
            size = 6 + ((at(p + 4) << 8) | at(p + 5))
            body = b""
            if wanted(code):
                if at(p + 6) & 0xC0 == 0x80:
                    h = 9 + at(p + 8)
                else:
                    h = 7
                    while h < 24 and at(p + h - 1) == 0xFF:
                        h += 1
                    if at(p + h - 1) & 0xC0 == 0x40:
                        h += 2
                    if at(p + h - 1) >> 4 == 2:
                        h += 4
                    elif at(p + h - 1) >> 4 == 3:
                        h += 9
                body = data[p + h : p + size]
            out.append((p, code, size, junk, body))
        junk = 0
        p += size
    return out


def pva_walk(data: bytes) -> list[tuple[int, int | None, bytes]]:
    out = []
    p = 0
    n = len(data)
    while p < n:
        if not (p + 1 < n and data[p] == 0x41 and data[p + 1] == 0x56):
            p += 1
            continue
        if p + 8 > n:
            break
        kind, flags, length = data[p + 2], data[p + 5], (data[p + 6] << 8) | data[p + 7]
        if kind != 1:
            p += 8 + length
            continue
        h = 12 if flags & 0x10 else 8
        pts = int.from_bytes(data[p + 8 : p + 12], "big") if flags & 0x10 and p + 12 <= n else None
        size = max(length + 8 - h, 0)
        out.append((p, pts, data[p + h : p + h + size]))
        p += h + size
    return out

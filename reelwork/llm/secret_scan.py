"""Secrets in texts: plain patterns, and credentials whose parts lie in one paragraph.

A bare identifier, a random-looking string or a service address is weak evidence alone.
Each such part has a scope, the text between two blank lines. Parts of different roles in
one scope are linked, however far apart, and only linked identifiers and keys are reported: a key needs an identifier or
an address with it, an identifier needs a key.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwork.llm.spans import Span, with_spans

PLAIN = ("assign", "access", "hex")
KINDS = (*PLAIN, "id", "key")
MIN_KEY = 16
MIN_BITS = 3.5

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|key_?id|access_?key(?:_?id)?)["']? *[:=] *["']?([A-Za-z0-9_.@+-]{3,})|\b(A[A-Z]{3}[A-Z0-9]{12,16})\b""", re.I | re.A)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|\b(?:host|server|endpoint|url)["']? *[:=] *["']?[A-Za-z0-9.-]+""", re.I | re.A)
KEY = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{{{MIN_KEY},}}={{0,2}}(?![A-Za-z0-9+/_=-])")
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")


def plain_spans(text: str) -> list[Span]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def looks_random(text: str) -> bool:
    """Digits, small and capital letters in a mix that words, paths and numbers do not have."""
    if not (re.search("[0-9]", text) and re.search("[a-z]", text) and re.search("[A-Z]", text)):
        return False
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) >= MIN_BITS


def overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the spans, in order and apart from each other, meets the range."""
    k = bisect_left(spans, (end,)) - 1
    return k >= 0 and spans[k][1] > start


def linked_parts(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers and keys that a complementary part accompanies."""
    keys = [m.span() for m in KEY.finditer(text) if looks_random(m[0])]
    known_keys = sorted((a, b) for kind, a, b in plain if kind in ("assign", "hex"))
    if not keys and not known_keys:
        return []
    identifiers = [m.span(m.lastindex) for m in IDENTIFIER.finditer(text) if m[1] or m[2][:4].isupper() and re.search("[0-9]", m[2])]
    endpoints = [m.span() for m in ENDPOINT.finditer(text)]
    access = sorted((a, b) for kind, a, b in plain if kind == "access")
    keys = [s for s in keys if not any(overlaps(o, *s) for o in (endpoints, identifiers, access))]
    blanks = [m.start() for m in BLANK_LINE.finditer(text)]

    def scope(span: tuple[int, int]) -> tuple[int, int]:
        k = bisect_left(blanks, span[0])
        return blanks[k - 1] if k else 0, blanks[k] if k < len(blanks) else len(text)

    found = [("key", *s) for s in keys if any(overlaps(o, *scope(s)) for o in (identifiers, access, endpoints))]
    found += [("id", *s) for s in identifiers if any(overlaps(o, *scope(s)) for o in (keys, merged(known_keys)))]
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ordered spans with those that overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find(text: str) -> tuple[list[Span], list[Span]]:
    plain = plain_spans(text)
    covered = merged(sorted(s[1:] for s in plain))
    return plain, [s for s in linked_parts(text, plain) if not overlaps(covered, *s[1:])]


def finder() -> Callable[[str], tuple[list[Span], list[Span]]]:
    return find


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add counts, digest and spans of the secrets in `text`; see `spans.with_spans`."""
    return with_spans(docs, KINDS, PLAIN, finder)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")

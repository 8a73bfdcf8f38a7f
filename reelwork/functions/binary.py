"""Column expressions on bytes: big-endian integers, single bytes, bit fields.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def long_to_be8(col: str | Column) -> Column:
    """A bigint as 8 bytes, big-endian two's complement (hex of a negative is its 64-bit form)."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("bigint")), 16, "0"))


def be8_to_long(col: str | Column) -> Column:
    """The first 8 bytes of a binary as a signed big-endian bigint (null if shorter)."""
    head = F.substring(_c(col), 1, 8)
    return F.when(F.octet_length(head) == 8, F.conv(F.hex(head), 16, -10).cast("bigint"))


def pack_label(label: str | Column, payload: str | Column) -> Column:
    """8-byte big-endian label followed by the payload bytes."""
    return F.concat(long_to_be8(label), _c(payload))


def unpack_image(col: str | Column) -> Column:
    """Bytes after the 8-byte label, exact length, possibly empty."""
    c = _c(col)
    return F.substring(c, F.lit(9), F.greatest(F.octet_length(c) - 8, F.lit(0)))


def byte_at(col: str | Column, i: int | Column) -> Column:
    """Unsigned value of byte i (0-based) of a binary, null when past the end."""
    pos = F.lit(i + 1) if isinstance(i, int) else i + 1
    one = F.substring(_c(col), pos, F.lit(1))
    return F.when(F.octet_length(one) == 1, F.conv(F.hex(one), 16, 10).cast("int"))


def be_uint(col: str | Column, i: int, n: int) -> Column:
    """Bytes i..i+n-1 (0-based) as an unsigned big-endian integer (bigint), null if short."""
    part = F.substring(_c(col), i + 1, n)
    return F.when(F.octet_length(part) == n, F.conv(F.hex(part), 16, 10).cast("bigint"))


def bits(value: Column, total: int, first: int, width: int) -> Column:
    """Bit field of `width` bits starting `first` bits from the top of a `total`-bit value."""
    return F.shiftright(value, total - first - width).bitwiseAND(F.lit((1 << width) - 1)).cast("int")

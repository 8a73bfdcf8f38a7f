"""Personal data in texts, also where it is disguised.

Addresses, card numbers and phone numbers are found as written. Then a transducer
rewrites disguises: look-alike characters, invisible characters, spelled digits and
worded or bracketed "at" and "dot". It keeps the source range of every character it
writes, so that what is found in the rewritten text is reported at its source
characters. Found spans never replace plainly written ones.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwork.llm.spans import Span, with_spans

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKE = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "ѵ": "v", "ԝ": "w", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "У": "Y",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g", "ſ": "s", "İ": "I",
}
INVISIBLE = "­​‌‍⁠﻿"
DIGIT_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9,
    "cero": 0, "uno": 1, "dos": 2, "tres": 3, "cuatro": 4, "cinco": 5, "seis": 6, "siete": 7, "ocho": 8, "nueve": 9,
    "zéro": 0, "deux": 2, "trois": 3, "quatre": 4, "cinq": 5, "sept": 7, "huit": 8, "neuf": 9,
    "null": 0, "eins": 1, "zwei": 2, "drei": 3, "vier": 4, "fünf": 5, "sechs": 6, "sieben": 7, "acht": 8, "neun": 9,
}

_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_SPELLED = rf"\b(?:{_WORD})(?:[ -]?(?:{_WORD}))*\b"
_AT = r"\s{0,3}(?:\[\s?(?:at|@)\s?\]|\(\s?(?:at|@)\s?\)|\{\s?(?:at|@)\s?\}|<\s?(?:at|@)\s?>)\s{0,3}"
_DOT = r"\s{0,3}(?:\[\s?(?:dot|\.)\s?\]|\(\s?(?:dot|\.)\s?\)|\{\s?(?:dot|\.)\s?\}|<\s?(?:dot|\.)\s?>)\s{0,3}"
_LABEL = r"[A-Za-z0-9-]{1,63}"
#: A bare "at" counts only before a host name: one with a worded dot, or one with a written dot after a name that no plain word has.
REWRITES = re.compile(
    rf"(?P<at>{_AT})|(?P<dot>{_DOT})"
    rf"|(?P<bare_at>(?<=[A-Za-z0-9]) {{1,2}}at {{1,2}}(?={_LABEL}(?: dot |{_DOT}){_LABEL}))"
    rf"|(?P<host_at>(?<=[A-Za-z0-9]) {{1,2}}at {{1,2}}(?={_LABEL}\.{_LABEL}))"
    rf"|(?P<bare_dot>(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus (?=(?:{_WORD}|[0-9])\b))"
    rf"|(?P<spelled>{_SPELLED})"
    r"|(?P<spaced>(?<=[A-Za-z0-9]) ?@ ?(?=[A-Za-z0-9]+\.[A-Za-z]))"
    r"|(?P<letter>(?<=[0-9])[OolI](?=[0-9 -]))",
    re.I,
)
BRACKETED = re.compile(r"[\[({<]\s?(?:at|dot|@|\.)\s?[\])}>]")
HOST_AT = re.compile(r" at {1,2}[a-z0-9-]+\.[a-z0-9-]")
#: Two spelled digits in a row, or one after a sign that may stand for a dot.
SPELLED = re.compile(rf"(?:{_WORD})[ -]?(?:{_WORD})|[.\])](?:{_WORD})\b")
DIGIT_LETTER = re.compile(r"[0-9][oli][0-9 -]")
ODD_NAME = re.compile(r"[A-Za-z0-9._%+-]*[0-9._%+-][A-Za-z0-9._%+-]*\Z")


def may_hide(text: str) -> bool:
    """Quick test for anything that REWRITES could change; true for every text that `rewrite` changes."""
    text = text.lower()
    return bool(
        " dot " in text
        or " @" in text
        or "@ " in text
        or BRACKETED.search(text)
        or HOST_AT.search(text)
        or "plus " in text
        or SPELLED.search(text)
        or DIGIT_LETTER.search(text)
    )


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> list[Span]:
    """Each @ with a host after it and a name before it; linear in the length of the text."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        if match := DOMAIN.match(text, at):
            start = at
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                end = match.end()
                found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    return found


def numbers(text: str) -> list[Span]:
    found = [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def plain_spans(text: str) -> list[Span]:
    return emails(text) + (numbers(text) if DIGIT.search(text) else [])


def look_alikes() -> dict[int, str]:
    """Every character that stands for one ASCII letter, digit or sign: full-width forms, other digits, look-alikes."""
    table = {ord(a): b for a, b in LOOK_ALIKE.items()}
    for c in range(0x80, 0x1FBFA):
        if unicodedata.category(chr(c)) == "Nd":
            table[c] = str(unicodedata.digit(chr(c)))
        elif 0xFF01 <= c <= 0xFF5E or 0x1D400 <= c <= 0x1D7FF:
            plain = unicodedata.normalize("NFKC", chr(c))
            if len(plain) == 1 and plain.isascii():
                table[c] = plain
    return table


def rewrite(text: str, same_length: str) -> tuple[str, list[int], list[int], list[int]]:
    """The text without disguises, and for its pieces: where they begin there, and their source start and end.

    `same_length` is the text after one-to-one replacements. A piece whose source is as
    long as the piece maps character by character; any other maps as a whole.
    """
    parts, begins, starts, ends = [], [], [], []
    size = done = 0

    def write(piece: str, start: int, end: int) -> None:
        nonlocal size
        if piece:
            parts.append(piece)
            begins.append(size)
            starts.append(start)
            ends.append(end)
            size += len(piece)

    for m in REWRITES.finditer(same_length):
        kind, new = m.lastgroup, m[0]
        if kind in ("at", "bare_at", "spaced"):
            new = "@"
        elif kind == "host_at" and ODD_NAME.search(same_length[max(0, m.start() - 64) : m.start()].rpartition(" ")[2]):
            new = "@"
        elif kind in ("dot", "bare_dot"):
            new = "."
        elif kind == "plus":
            new = "+"
        elif kind == "letter":
            new = "0" if new in "Oo" else "1"
        elif kind == "spelled":
            words = list(re.finditer(_WORD, new, re.I))
            if len(words) < 2 and not same_length[max(0, m.start() - 5) : m.start()].lower().endswith((" dot ", ".", "]", ")")):
                continue
            write(same_length[done : m.start()], done, m.start())
            for w in words:
                write(str(DIGIT_WORDS[w[0].lower()]), m.start() + w.start(), m.start() + w.end())
            done = m.end()
            continue
        if new != m[0]:
            write(same_length[done : m.start()], done, m.start())
            write(new, *m.span())
            done = m.end()
    write(same_length[done:], done, len(text))
    return "".join(parts), begins, starts, ends


def disguised_spans(text: str, table: dict[int, str]) -> list[Span]:
    """What is found in the rewritten text, at its source characters."""
    seen = text
    if not text.isascii():
        if any(c in text for c in INVISIBLE):
            place = [i for i, c in enumerate(text) if c not in INVISIBLE]
            inner = disguised_spans("".join(text[i] for i in place), table) + plain_spans("".join(text[i] for i in place))
            return [(kind, place[a], place[b - 1] + 1) for kind, a, b in inner]
        if not table.keys().isdisjoint(map(ord, set(text))):
            seen = text.translate(table)
    if seen is text and not may_hide(text):
        return []
    new, begins, starts, ends = rewrite(text, seen)

    def source(position: int, side: int) -> int:
        k = bisect_right(begins, position) - 1
        size = (begins[k + 1] if k + 1 < len(begins) else len(new)) - begins[k]
        return starts[k] + position - begins[k] + side if ends[k] - starts[k] == size else (ends[k] if side else starts[k])

    return [(kind, source(a, 0), source(b - 1, 1)) for kind, a, b in plain_spans(new)]


def finder() -> Callable[[str], tuple[list[Span], list[Span]]]:
    table = look_alikes()

    def find(text: str) -> tuple[list[Span], list[Span]]:
        plain = plain_spans(text)
        further = [s for s in disguised_spans(text, table) if not any(a <= s[1] and s[2] <= b for _, a, b in plain)]
        return plain, sorted(set(further))

    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add counts, digest and spans of the personal data in `text`; see `spans.with_spans`."""
    return with_spans(docs, KINDS, KINDS, finder)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")

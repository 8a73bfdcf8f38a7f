"""Found spans of a text: order, text form and digest, and the columns that report them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelwork.llm.text_arrays import strings

Span = tuple[str, int, int]


def span_text(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """kind:start:end of all spans by start, then in the order of the kinds; ends are exclusive, in characters."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def with_spans(docs: DataFrame, kinds: tuple[str, ...], counted: tuple[str, ...], finder: Callable[[], Callable[[str], tuple[list[Span], list[Span]]]]) -> DataFrame:
    """Add the spans that `finder()` returns for every text as (plain, further) lists.

    Adds `n_<kind>` for every counted kind (plain spans), `base_sha256` (digest of the
    plain spans), `spans` (all spans) and `n_added` (number of further spans). Input columns
    of these names are replaced; all rows stay; a null text counts as empty.
    """
    fields = [*(T.StructField(f"n_{k}", T.LongType()) for k in counted), T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType()), T.StructField("n_added", T.LongType())]
    kept = docs.drop(*[f.name for f in fields])
    at = [c.lower() for c in kept.columns].index("text")
    types = [pa.int64()] * len(counted) + [pa.string(), pa.string(), pa.int64()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_in = finder()
        for batch in batches:
            rows = []
            for text in strings(batch.column(at)):
                plain, further = find_in(text)
                found = [k for k, _, _ in plain]
                digest = hashlib.sha256(span_text(plain, kinds).encode()).hexdigest()
                rows.append((*map(found.count, counted), digest, span_text(plain + further, kinds), len(further)))
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *[f.name for f in fields]])

    return kept.mapInArrow(find, T.StructType([*kept.schema.fields, *fields]))

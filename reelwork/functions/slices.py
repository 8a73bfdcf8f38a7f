"""Functions over rows that hold long binary values, run on a few megabytes at a time.

Spark hands Python up to 10,000 rows at once. With rows of many kilobytes, a copy of all their
bytes and everything found in them would be held together, so the memory of a worker would
grow with the rows of a partition. Here a worker holds what one slice of rows needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pd.DataFrame]:
    """The rows of all batches in order, as frames of about `size` bytes and at least one row."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, size))
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows).to_pandas(integer_object_nulls=True)


def map_slices(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: T.StructType) -> DataFrame:
    """Like `df.mapInPandas(function, schema)`, but rows come and go in slices of bounded size."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in function(slices(batches)):
            if len(found):
                yield from pa.Table.from_pandas(found, schema=arrow, preserve_index=False).to_batches()

    return df.mapInArrow(run, schema)

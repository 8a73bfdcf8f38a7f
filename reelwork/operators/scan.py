"""Ordered scans over the rows of a group that stay parallel when one group is huge.

Questions such as "the largest end offset of any earlier chunk of this file" or
"the last start code before this chunk" are prefix scans over a group in byte
order. A window partitioned by the group alone runs a whole group in one task,
and one file (a long live feed) can hold a large share of all rows.

`exclusive_scan` works in two levels instead. Rows are cut into buckets of
`span` bytes of the order column (a file offset). Level one is a window inside
each (group, bucket), so a hot file is spread over many tasks. Level two is a
window over one summary row per (group, bucket): file size / span rows, e.g.
about 33,000 for a 33 TB file at the default 1 GiB span. The two results are
combined per row. All four operations are associative, so the result equals
the one-level window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwork.session import shared_dir

# Bytes of file offset per level-one bucket.
ORDER_BUCKET_BYTES = 1 << 30
OPS = ("sum", "max", "last", "next")


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived table (one row per chunk) to the checkpoint folder.

    Scans read their input several times; materializing it once keeps the
    expensive work under it (deduplicating chunk content, searching bytes) from
    running once per branch, and cuts the lineage a lost executor would replay.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _window_agg(op: str, col: Column) -> Column:
    if op == "sum":
        return F.sum(col)
    if op == "max":
        return F.max(col)
    # "next" looks back over rows in descending order: Spark keeps one running value there, and none for frames that look ahead
    return F.last(col, ignorenulls=True)


def _bucket_agg(op: str, value: Column, order: Column) -> Column:
    if op in ("sum", "max"):
        return _window_agg(op, value)
    keyed = F.when(value.isNotNull(), order)
    return F.max_by(value, keyed) if op == "last" else F.min_by(value, keyed)


def _combine(op: str, local: Column, carried: Column) -> Column:
    if op == "sum":
        return F.when(local.isNull() & carried.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0))
        )
    if op == "max":
        return F.greatest(local, carried)
    return F.coalesce(local, carried)


def exclusive_scans(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    specs: Sequence[tuple[str | Column, str, str]],
    span: int | None = None,
) -> DataFrame:
    """Add one column per (value, op, out_col) spec: `op` of `value` over the rows of the
    same group strictly before (op = sum, max, last non-null) or strictly after
    (op = next: first non-null) each row in `order_col` order; null when there is none.

    All specs share one bucket summary, one pair of windows and one join.
    `order_col` must be unique within a group and non-negative (a file offset).
    """
    for _, op, _ in specs:
        if op not in OPS:
            raise ValueError(f"op must be one of {OPS}")
    group = list(group_cols)
    span = span or ORDER_BUCKET_BYTES
    order = F.col(order_col)
    rows = df.withColumn("_scan_b", F.floor(order / F.lit(span)).cast("bigint"))
    for i, (value, _, _) in enumerate(specs):
        rows = rows.withColumn(f"_scan_v{i}", F.col(value) if isinstance(value, str) else value)
    before_in = Window.partitionBy(*group, "_scan_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    after_in = Window.partitionBy(*group, "_scan_b").orderBy(F.desc(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    before_out = Window.partitionBy(*group).orderBy("_scan_b").rowsBetween(Window.unboundedPreceding, -1)
    after_out = Window.partitionBy(*group).orderBy(F.desc("_scan_b")).rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy(*group, "_scan_b").agg(
        *[_bucket_agg(op, F.col(f"_scan_v{i}"), order).alias(f"_scan_t{i}") for i, (_, op, _) in enumerate(specs)]
    )
    carried = summary.select(
        *group,
        "_scan_b",
        *[
            _window_agg(op, F.col(f"_scan_t{i}")).over(after_out if op == "next" else before_out).alias(f"_scan_c{i}")
            for i, (_, op, _) in enumerate(specs)
        ],
    )
    local = rows.select(
        "*",
        *[
            _window_agg(op, F.col(f"_scan_v{i}")).over(after_in if op == "next" else before_in).alias(f"_scan_l{i}")
            for i, (_, op, _) in enumerate(specs)
        ],
    )
    out = local.join(carried, [*group, "_scan_b"], "left")
    temp = ["_scan_b"]
    for i, (_, op, name) in enumerate(specs):
        out = out.withColumn(name, _combine(op, F.col(f"_scan_l{i}"), F.col(f"_scan_c{i}")))
        temp += [f"_scan_v{i}", f"_scan_l{i}", f"_scan_c{i}"]
    return out.drop(*temp)


def exclusive_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value: str | Column,
    op: str,
    out_col: str,
    span: int | None = None,
) -> DataFrame:
    """One spec of `exclusive_scans`."""
    return exclusive_scans(df, group_cols, order_col, [(value, op, out_col)], span)

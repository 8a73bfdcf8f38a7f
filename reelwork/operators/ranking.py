"""Ordering helpers that stay distributed when one group holds a large share of rows.

`first_k` keeps the k first rows of each group in a given order without sending
a whole group to one task: rows are first spread over salt buckets, each bucket
keeps its own k first rows, and only those candidates are ranked per group.
The k first rows of a group are always among the union of the buckets' k first.

`positions` numbers the rows of each group in order 0, 1, 2, ... over the whole
group. It range-partitions by (group, order), counts rows per partition, turns
the counts (one small row per partition) into starting offsets, and adds the
offset to each row's index inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwork.session import shared_dir

SALT_BUCKETS = 64


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    k: int,
    rank_col: str = "idx",
    salt_buckets: int = SALT_BUCKETS,
    salt_col: str | Column | None = None,
) -> DataFrame:
    """The k first rows per group by `order_cols`, with `rank_col` = position from 0.

    `order_cols` must make the order total within a group (ties among identical
    rows are harmless). `salt_col` picks the spreading column (default: a hash
    of the whole row).
    """
    order = _cols(order_cols)
    salt = F.xxhash64(*df.columns) if salt_col is None else (F.col(salt_col) if isinstance(salt_col, str) else salt_col)
    bucket = "_bucket"
    local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    candidates = (
        df.withColumn(bucket, F.pmod(salt, F.lit(salt_buckets)))
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_local", bucket)
    )
    ranked = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(ranked) - 1)
        .where(F.col(rank_col) < k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row of each group 0, 1, ... in `order_cols` order, distributed.

    The frame is range-partitioned and sorted once; the only per-group state
    is one count per (partition, group), which stays small.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*_cols(group_cols), *_cols(order_cols)]
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # The index inside a partition: monotonically_increasing_id keeps it in the low 33 bits.
    tagged = tagged.withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    shared_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid", *group_cols).agg(F.count("*").alias("_n"), F.min("_local").alias("_lo"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *group_cols, "_lo", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    out = tagged.join(offsets, ["_pid", *group_cols])
    return out.withColumn(pos_col, (F.col("_off") + F.col("_local") - F.col("_lo")).cast("bigint")).drop(
        "_pid", "_mid", "_local", "_off", "_lo"
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_col: str,
    out_col: str = "before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Sum of `value_col` over the rows before each row of its group, distributed.

    Like `positions`, the frame is range-sorted once; each partition adds the
    totals of earlier partitions of the same group (one small row per partition
    and group) to a running sum that never leaves the partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*_cols(group_cols), *_cols(order_cols)]
    shared_dir(spark)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_pid", *group_cols).orderBy(*_cols(order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = tagged.groupBy("_pid", *group_cols).agg(F.sum(value_col).alias("_t"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    out = tagged.withColumn("_loc", F.coalesce(F.sum(value_col).over(local), F.lit(0))).join(
        offsets, ["_pid", *group_cols]
    )
    return out.withColumn(out_col, (F.col("_off") + F.col("_loc")).cast("bigint")).drop("_pid", "_off", "_loc")

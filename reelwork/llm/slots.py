"""A filter of bounded size that keeps texts which nobody asks for from being moved between machines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table sent to all tasks has at most this many numbers, whatever the size of the data.
SLOTS = 1 << 18


def maybe_wanted(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The rows whose 64-bit key is among the wanted keys, and some others: a join with the wanted keys must follow."""
    slots = wanted.select(F.pmod(wanted_key, F.lit(SLOTS)).alias("_slot")).distinct()
    return rows.withColumn("_slot", F.pmod(key, F.lit(SLOTS))).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")

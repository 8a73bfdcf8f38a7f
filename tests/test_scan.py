"""The two-level ordered scan equals a one-level window over the whole group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelwork.operators.scan import exclusive_scan

ONE_LEVEL = {
    "sum": lambda c, w: F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)),
    "max": lambda c, w: F.max(c).over(w.rowsBetween(Window.unboundedPreceding, -1)),
    "last": lambda c, w: F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
    "next": lambda c, w: F.first(c, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)),
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(11)
    data = []
    # made-up groups: one large, several small, one with a single row; values null a third of the time
    for g, n in (("big", 400), ("a", 7), ("b", 1), ("c", 30)):
        starts = sorted(rng.sample(range(0, 50_000), n))
        for s in starts:
            data.append((g, s, rng.choice([None, rng.randint(-50, 500)])))
    return spark.createDataFrame(data, "g string, start bigint, v bigint")


@pytest.mark.parametrize("span", [1, 97, 4096, 1 << 30])
@pytest.mark.parametrize("op", ["sum", "max", "last", "next"])
def test_two_levels_equal_one(rows, op, span):
    want = rows.withColumn("out", ONE_LEVEL[op](F.col("v"), Window.partitionBy("g").orderBy("start")))
    got = exclusive_scan(rows, ["g"], "start", "v", op, "out", span=span)
    key = ["g", "start", "v", "out"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())

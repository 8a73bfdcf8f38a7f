"""Jobs that write files: what readers find after a run, a rerun and a failed run."""

import os

import pytest
from pyspark.sql import functions as F

from reelwork.functions.binary import pack_label
from reelwork.operators import messages as msg
from reelwork.plans import files, frames
from reelwork.sinks.files import read_sequence_files, write_keyed_parts

PARTS = [str(k) for k in range(msg.REDUCERS)]


def test_keyed_parts_are_sorted_and_a_hot_key_spreads_over_files(spark, scratch):
    rows = spark.range(600).select(F.when(F.col("id") < 400, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 20)).alias("key"), (F.col("id") * 7 % 600 - 300).alias("label"))
    dealt = msg.in_parts(rows.withColumn("value", pack_label("label", F.lit(b"image"))), ["label"])
    want = [(r.key, bytes(r.value)) for r in dealt.orderBy("part", "pos").collect()]
    run = write_keyed_parts(dealt, scratch, msg.REDUCERS, file_bytes=1300)
    names = [f"{k:03d}" for k in range(len([n for n in os.listdir(run) if n.startswith("part-")]))]
    found = read_sequence_files(spark, run, names).orderBy("seq_file", "rec_no").collect()
    assert [(r.key, bytes(r.value)) for r in found] == want
    per_file = [sum(r.seq_file == n for r in found) for n in names]
    assert len(names) % msg.REDUCERS == 0 and max(per_file) <= 100
    labels = {}
    for r in found:
        labels.setdefault(r.key, []).append(int.from_bytes(r.value[:8], "big", signed=True))
    assert len(labels) == 21 and all(x == sorted(x) for x in labels.values())

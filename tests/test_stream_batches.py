"""Streams take many small files in one batch, so the cost of a batch doesn't grow with the number of files."""

import datetime as dt
import os

from reelwork.streaming import jobs


def test_small_files_share_a_batch(spark, tmp_path):
    arriving, work = str(tmp_path / "lines"), str(tmp_path / "work")
    lines = [("f", k, f"a b{k % 3}") for k in range(24)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").repartition(6).write.parquet(arriving)
    assert len([name for name in os.listdir(arriving) if name.endswith(".parquet")]) > 1
    counts = jobs.word_count_stream(spark, arriving, work)
    assert {tuple(row) for row in counts.collect()} == {("a", 24), ("b0", 8), ("b1", 8), ("b2", 8)}
    batches = [name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()]
    assert len(batches) == 1


def test_only_wanted_files_of_the_chunk_table_are_moved(spark, tmp_path):
    now = dt.datetime(2026, 3, 2)
    rows = [(f"/{name}", name, 0, 4, name.encode() * 4, now) for name in "abc"]
    table = jobs.ChunkTable(spark, str(tmp_path / "table"))
    table.upsert(spark.createDataFrame(rows, "path string, file_name string, start long, length long, content binary, received_at timestamp"), 0)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for names whose number Spark cannot tell
    try:
        found = table.read(spark.createDataFrame([("b",)], "file_name string"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [(r.file_name, bytes(r.content)) for r in found.collect()] == [("b", b"bbbb")]
    finally:
        spark.conf.set(limit, before)

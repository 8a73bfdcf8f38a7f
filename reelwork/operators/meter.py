"""Decoder throughput from display-event logs: fixed windows, data-driven reports, run summaries.

Input rows are `(run_id, host, file_name, frame_no, event_ts, logged_at)`.
Repeated rows of a frame collapse to the earliest event time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = "500 milliseconds"
REPORT_EVERY_CS = 50
STALL_SECONDS = 1


def distinct_events(ticks: DataFrame) -> DataFrame:
    """One event per (run_id, frame_no) at its earliest event_ts."""
    return ticks.groupBy("run_id", "frame_no").agg(F.min("event_ts").alias("event_ts"))


def throughput_windows(events: DataFrame) -> DataFrame:
    """Frames per half-second event-time window per run, cumulative frames and average rate.

    Windows are tumbling, aligned to the epoch. The running figures are computed
    over one row per (run, window), not over the events.
    """
    per_window = events.groupBy("run_id", F.window("event_ts", WINDOW).alias("w")).agg(
        F.count("*").alias("frames"), F.min("event_ts").alias("_first")
    )
    run_order = Window.partitionBy("run_id").orderBy("w.start")
    cum = F.sum("frames").over(run_order.rowsBetween(Window.unboundedPreceding, 0))
    first = F.min("_first").over(Window.partitionBy("run_id"))
    seconds = (F.unix_micros(F.col("w.end")) - F.unix_micros(first)) / 1e6
    return per_window.select(
        "run_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "frames",
        (F.col("frames") / 0.5).alias("fps"),
        cum.cast("bigint").alias("cum_frames"),
        (cum / seconds).alias("avg_fps"),
    )


def throughput_meter(ticks: DataFrame) -> DataFrame:
    return throughput_windows(distinct_events(ticks))


def _clock(ts: Column) -> tuple[Column, Column]:
    micros = F.unix_micros(ts)
    secs = F.floor(micros / 1_000_000).cast("bigint")
    return secs, micros - secs * 1_000_000


def centiseconds(a: Column, b: Column) -> Column:
    """(s_a - s_b) x 100 + trunc((u_a - u_b) / 10000), the decoder's centisecond clock difference."""
    sa, ua = _clock(a)
    sb, ub = _clock(b)
    return ((sa - sb) * 100 + ((ua - ub) / 10_000).cast("bigint")).cast("bigint")


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("k", T.LongType()),
        T.StructField("frames", T.LongType()),
        T.StructField("elapsed_cs", T.LongType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("total_cs", T.LongType()),
        T.StructField("avg_fps", T.DoubleType()),
    ]
)


def _cs(sa: int, ua: int, sb: int, ub: int) -> int:
    return (sa - sb) * 100 + int((ua - ub) / 10_000)


def _reports(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one run's events in frame order and emit a report whenever 0.5 s have passed."""
    pdf = pdf.sort_values("frame_no")
    micros = pdf["micros"].to_numpy(dtype=np.int64)
    secs = np.floor_divide(micros, 1_000_000)
    us = micros - secs * 1_000_000
    frames_no = pdf["frame_no"].to_numpy()
    rows = []
    begin = 0
    last = 0
    for i in range(len(micros)):
        k = i + 1
        elapsed = _cs(secs[i], us[i], secs[begin], us[begin])
        if elapsed >= REPORT_EVERY_CS:
            total = _cs(secs[i], us[i], secs[0], us[0])
            rows.append(
                (
                    int(pdf["run_id"].iloc[0]),
                    int(frames_no[i]),
                    k,
                    k - last,
                    elapsed,
                    (k - last) * 100 / elapsed,
                    total,
                    (k * 100 / total) if total > 0 else None,
                )
            )
            begin = i
            last = k
    return pd.DataFrame(rows, columns=[f.name for f in REPORT_SCHEMA])


def meter_reports(ticks: DataFrame) -> DataFrame:
    """Data-driven rate reports: one whenever at least 50 centiseconds passed since the last.

    The report points depend on every earlier report of the run, so each run is
    walked in frame order by one Arrow-batched function over (frame_no, time) pairs.
    """
    events = distinct_events(ticks).select("run_id", "frame_no", F.unix_micros("event_ts").alias("micros"))
    return events.groupBy("run_id").applyInPandas(_reports, REPORT_SCHEMA)


def _mode_rank(counts: DataFrame, col: str) -> DataFrame:
    """Most frequent value of `col` per run from (run_id, col, _c) counts, ties by the smallest."""
    order = Window.partitionBy("run_id").orderBy(F.col("_c").desc(), F.col(col).asc())
    return counts.withColumn("_r", F.row_number().over(order)).where("_r = 1").select("run_id", col)


def run_fps_summary(ticks: DataFrame) -> DataFrame:
    """Per run: host and file (most frequent), frames, elapsed centiseconds, average rate,
    out-of-order events, stalls over one second, and repeated input rows."""
    events = distinct_events(ticks)
    in_run = Window.partitionBy("run_id").orderBy("frame_no")
    prev = F.lag("event_ts").over(in_run)
    flagged = events.select(
        "run_id",
        "frame_no",
        "event_ts",
        (F.col("event_ts") < prev).alias("_ooo"),
        ((F.unix_micros("event_ts") - F.unix_micros(prev)) > STALL_SECONDS * 1_000_000).alias("_stall"),
    )
    per_run = flagged.groupBy("run_id").agg(
        F.count("*").alias("frames"),
        F.min_by("event_ts", "frame_no").alias("_first"),
        F.max_by("event_ts", "frame_no").alias("_last"),
        F.count_if("_ooo").alias("out_of_order"),
        F.count_if("_stall").alias("stalls"),
    )
    rows = ticks.groupBy("run_id").agg(F.count("*").alias("_rows"))
    hosts = _mode_rank(ticks.where(F.col("host").isNotNull()).groupBy("run_id", "host").agg(F.count("*").alias("_c")), "host")
    files = _mode_rank(
        ticks.where(F.col("file_name").isNotNull()).groupBy("run_id", "file_name").agg(F.count("*").alias("_c")), "file_name"
    )
    total = centiseconds(F.col("_last"), F.col("_first"))
    out = per_run.join(rows, "run_id").join(hosts, "run_id", "left").join(files, "run_id", "left")
    return out.select(
        "run_id",
        "host",
        "file_name",
        "frames",
        total.alias("total_cs"),
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("frames") * 100 / total).alias("avg_fps"),
        "out_of_order",
        "stalls",
        (F.col("_rows") - F.col("frames")).alias("repeats"),
    )


# Reference SQL over a `decode_ticks` view (session time zone UTC), used to test the jobs.
THROUGHPUT_METER_SQL = """
WITH ev AS (SELECT run_id, frame_no, min(event_ts) AS event_ts FROM decode_ticks GROUP BY run_id, frame_no),
w AS (SELECT run_id, time_bucket(INTERVAL '500 milliseconds', event_ts) AS window_start, count(*) AS frames
      FROM ev GROUP BY ALL),
f AS (SELECT run_id, min(event_ts) AS first_ts FROM ev GROUP BY run_id)
SELECT w.run_id, window_start, window_start + INTERVAL '500 milliseconds' AS window_end, frames,
       frames / 0.5 AS fps,
       CAST(sum(frames) OVER (PARTITION BY w.run_id ORDER BY window_start) AS BIGINT) AS cum_frames,
       sum(frames) OVER (PARTITION BY w.run_id ORDER BY window_start)
         / ((epoch_us(window_start + INTERVAL '500 milliseconds') - epoch_us(first_ts)) / 1e6) AS avg_fps
FROM w JOIN f USING (run_id)
"""

RUN_FPS_SUMMARY_SQL = """
WITH ev AS (SELECT run_id, frame_no, min(event_ts) AS ts FROM decode_ticks GROUP BY run_id, frame_no),
o AS (SELECT *, lag(ts) OVER (PARTITION BY run_id ORDER BY frame_no) AS prev FROM ev),
agg AS (SELECT run_id, count(*) AS frames, epoch_us(arg_min(ts, frame_no)) AS a, epoch_us(arg_max(ts, frame_no)) AS b,
               count(*) FILTER (WHERE ts < prev) AS out_of_order,
               count(*) FILTER (WHERE epoch_us(ts) - epoch_us(prev) > 1000000) AS stalls
        FROM o GROUP BY run_id),
cs AS (SELECT *, CAST((floor(b / 1e6) - floor(a / 1e6)) * 100
                      + trunc(((b - floor(b / 1e6) * 1e6) - (a - floor(a / 1e6) * 1e6)) / 10000) AS BIGINT) AS total_cs
       FROM agg),
hc AS (SELECT run_id, host, count(*) AS c FROM decode_ticks WHERE host IS NOT NULL GROUP BY run_id, host),
h AS (SELECT run_id, host FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY c DESC, host) AS r FROM hc) WHERE r = 1),
fc AS (SELECT run_id, file_name, count(*) AS c FROM decode_ticks WHERE file_name IS NOT NULL GROUP BY run_id, file_name),
fl AS (SELECT run_id, file_name FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY c DESC, file_name) AS r FROM fc) WHERE r = 1),
rw AS (SELECT run_id, count(*) AS n FROM decode_ticks GROUP BY run_id)
SELECT cs.run_id, h.host, fl.file_name, frames, total_cs,
       CASE WHEN total_cs = 0 THEN 0.0 ELSE frames * 100.0 / total_cs END AS avg_fps,
       out_of_order, stalls, rw.n - frames AS repeats
FROM cs JOIN rw USING (run_id) LEFT JOIN h USING (run_id) LEFT JOIN fl USING (run_id)
"""

"""Sinks: tab-separated text and key/value sequence files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.sinks.runs import new_run

#: Parts of more value bytes than this are cut into several files.
FILE_BYTES = 1 << 30


def write_tab_text(df: DataFrame, key: str, value: str, folder: str) -> None:
    """`key<TAB>value` lines, one text part per task."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    df.select(line.alias("value")).write.mode("overwrite").text(folder)


def write_sequence_files(df: DataFrame, folder: str, file_col: str, order_col: str, key: str = "key", value: str = "value") -> list[str]:
    """One sequence file of (Text key, BytesWritable value) per distinct `file_col`, records in `order_col` order.

    The list of output files is small (one name per file); records are
    range-sorted by Spark and written by Hadoop's sequence-file writer.
    Returns the output file names in the order of the parts.
    """
    names = [r[0] for r in df.select(file_col).distinct().orderBy(file_col).collect()]
    index = {n: i for i, n in enumerate(names)}
    pairs = (
        df.select(file_col, order_col, key, value)
        .rdd.map(lambda r: ((index[r[0]], r[1]), (r[2], bytearray(r[3]))))
        .repartitionAndSortWithinPartitions(max(len(names), 1), lambda k: k[0])
        .map(lambda kv: kv[1])
    )
    pairs.saveAsSequenceFile(folder)
    return names


def write_keyed_parts(rows: DataFrame, folder: str, parts: int, file_bytes: int = FILE_BYTES) -> str:
    """Write (part, pos, key, value) as sequence files in a new run of the folder, sorted by pos within each part.

    Every part gets the same number of files, one unless the largest part has more than `file_bytes`
    bytes; file numbers go up with part and pos. So a key that holds most of the rows is
    written by several tasks. Returns the run's folder.
    """
    sizes = rows.groupBy("part").agg(F.count("*").alias("n"), F.sum(F.octet_length("value")).alias("size")).collect()  # a row for each part
    files = max([1, *(-(-r["size"] // file_bytes) for r in sizes)])
    counts = {r["part"]: r["n"] for r in sizes}
    run = new_run(folder)
    pairs = rows.select("part", "pos", "key", "value").rdd.map(lambda r: ((r[0] * files + r[1] * files // counts[r[0]], r[1]), (r[2], bytearray(r[3]))))
    pairs.repartitionAndSortWithinPartitions(parts * files, lambda k: k[0]).values().saveAsSequenceFile(run)
    return run


def read_sequence_files(spark, folder: str, names: list[str]) -> DataFrame:
    """Read back the parts written by `write_sequence_files`, with each record's position in its file."""
    sc = spark.sparkContext
    schema = T.StructType(
        [
            T.StructField("seq_file", T.StringType()),
            T.StructField("rec_no", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
    parts = []
    for i, name in enumerate(names):
        rdd = sc.sequenceFile(
            f"{folder.rstrip('/')}/part-{i:05d}", "org.apache.hadoop.io.Text", "org.apache.hadoop.io.BytesWritable"
        )
        parts.append(rdd.zipWithIndex().map(lambda kv, n=name: (n, kv[1], kv[0][0], bytes(kv[0][1]))))
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(sc.union(parts), schema)

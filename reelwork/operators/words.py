"""Token counts over text lines and the per-file line buffer of the early text mapper."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwork.operators.frames import join_bytes
from reelwork.operators.ranking import running_total

# Only these five characters separate tokens: space, tab, line feed, carriage return, form feed.
SEPARATORS = r"[ \t\n\r\f]+"
LINE_BUDGET = 56_000_000


def tokens(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per token occurrence (`word`)."""
    parts = F.filter(F.split(F.col(col), SEPARATORS), lambda t: t != "")
    return lines.select(F.explode(parts).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct token; partial aggregation absorbs very common tokens."""
    return tokens(lines).groupBy("word").agg(F.count("*").alias("n"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent tokens, ties by token in code-point order; rank from 1."""
    top = word_count(lines).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())))
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def line_budget_accumulation(lines: DataFrame, budget: int = LINE_BUDGET) -> DataFrame:
    """Per file: lines in order, each followed by a line feed, into one buffer of at most `budget` bytes.

    A line is appended whole while pos + length < budget; the first line that does
    not fit contributes its first budget - pos bytes, none if the buffer is just full, and ends it. Byte
    positions come from a distributed running total, so only lines that reach the
    buffer are gathered per file.
    """
    rows = lines.select("file_name", "line_no", "line", F.encode("line", "UTF-8").alias("bytes"))
    rows = rows.withColumn("step", F.octet_length("bytes") + 1)
    pos = running_total(rows, ["file_name"], ["line_no", "line"], "step", out_col="pos")
    fits = F.col("pos") + F.octet_length("bytes") < budget
    kept = pos.where(F.col("pos") <= budget).select(
        "file_name",
        "line_no",
        "line",
        fits.alias("whole"),
        F.when(fits, F.concat("bytes", F.unhex(F.lit("0A")))).otherwise(
            F.substring("bytes", F.lit(1), (F.lit(budget) - F.col("pos")).cast("int"))
        ).alias("piece"),
    )
    grouped = kept.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line", "piece"))).alias("parts"),
        F.count_if("whole").alias("lines"),
        F.max(F.when(~F.col("whole"), True).otherwise(False)).alias("filled"),
    )
    files = lines.select("file_name").distinct()
    out = files.join(grouped, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce(join_bytes(F.col("parts.piece")), F.lit(b"").cast("binary")).alias("buffer"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("filled", F.lit(False)).alias("filled"),
    )


# Reference SQL of the same results over a `text_lines` view, used to test the jobs.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
  WHERE word <> ''
  GROUP BY word
)
ORDER BY n DESC, word
LIMIT 100
"""

"""Duplicate lines across documents, also with one character more, less or changed.

Short lines are duplicates only when they are the same.

Two lines are within one edit exactly when one variant is common to both: the line
with one character taken out at the same place, or the line with one character taken out
and the other line as it is. Lines emit their variants as hashed keys, equal keys are
joined, and the earliest line of each key is kept after the edit distance is checked.

Most lines have no partner, so variants are made where one is possible only. An edit
leaves one half of a line as it was: lines whose halves both occur nowhere else are
done. It also leaves all parts but one as they were: of the others, those parts emit
variants outside which another line is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwork.llm.slots import maybe_wanted
from reelwork.session import checkpointed, shared_dir

#: In shorter lines one character can make another word, so they are only removed when they equal an earlier line.
MIN_CHARS = 20
#: Short lines without a letter or digit (brackets, rules, blank lines) structure a text and are never removed.
IN_WORD = r"[\p{L}\p{N}]"
#: Parts of a line between the halves and the single characters.
PARTS = 8
LINES, KEPT, HASH = "_lines_of_text", "_lines_kept", "_text_hash"
#: What tells a line from all others; rows that share a doc_id are told apart by their texts.
AT = ["doc_id", "text_hash", "line_no"]


def compared(line: Column) -> Column:
    """A line as it is compared: trimmed and in lower case."""
    return F.lower(F.trim(line))


def may_repeat(line: Column) -> Column:
    """Whether a line, as it is compared, is removed when it repeats an earlier one."""
    return (F.length(line) >= MIN_CHARS) | line.rlike(IN_WORD)


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line_no, line) of all lines that may repeat an earlier one, as they are compared."""
    lines = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    return lines.select(*AT, compared(F.col("raw")).alias("line")).where(may_repeat(F.col("line")))


def half_keys(line: Column) -> list[Column]:
    """Keys of both halves, cut for the line's own length and for a line with one character more; null for short lines."""
    size = F.length(line)
    keys = []
    for total in (size, size + 1):
        head = F.floor(total / 2).cast("int")
        keys += [F.xxhash64(total, F.lit(0), F.substring(line, F.lit(1), head)), F.xxhash64(total, F.lit(1), F.substring(line, size - (total - head) + 1, total - head))]
    return [F.when(size >= MIN_CHARS, key) for key in keys]


def parts_of(line: str, missing: int) -> str:
    """SQL for the parts of a line, cut as for a line with `missing` characters more: what surrounds each part as a hash, and the part.

    The missing character is taken to be inside each part in turn.
    """
    n = f"(length({line}) + {missing})"
    width = f"cast(ceil({n} / {PARTS}) as int)"
    return f"""transform(sequence(0, cast(ceil({n} / {width}) as int) - 1), b -> named_struct(
        'around', xxhash64({n}, b, substring({line}, 1, b * {width}), '|', substring({line}, least((b + 1) * {width}, {n}) + 1 - {missing})),
        'inner', substring({line}, b * {width} + 1, least({width}, {n} - b * {width}) - {missing}),
        'whole', {missing} = 1))"""


#: Keys of a part: with each character taken out, told by its place (changed) or not (left out); as it is, for longer lines.
VARIANTS = """if(whole, array(named_struct('key', xxhash64(around, 'left out', inner), 'kind', 'whole')),
    flatten(transform(sequence(1, length(inner)), i -> array(
        named_struct('key', xxhash64(around, 'changed', i, concat(substring(inner, 1, i - 1), substring(inner, i + 1))), 'kind', 'changed'),
        named_struct('key', xxhash64(around, 'left out', concat(substring(inner, 1, i - 1), substring(inner, i + 1))), 'kind', 'left out')))))"""


def with_partner(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key another row has too."""
    return rows.join(rows.groupBy(key).count().where("count > 1").select(key), key)


def repeated_near(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line_no) of distinct lines that are one edit away from an earlier distinct line."""
    halves = distinct.select("first.*", F.explode(F.array(*[f"half{k}" for k in range(4)])).alias("half")).where("half is not null")
    likely = with_partner(halves, "half").select(*AT).distinct().transform(checkpointed)
    few = maybe_wanted(docs.select("doc_id", "text"), F.xxhash64("text"), likely, F.col("text_hash"))
    texts = lines_of(few).join(likely, AT).distinct().select(F.struct(*AT).alias("at"), "line").transform(checkpointed)
    parts = texts.select("at", F.expr(f"inline(concat({parts_of('line', 0)}, {parts_of('line', 1)}))"))
    keys = with_partner(parts, "around").select("at", F.expr(f"inline({VARIANTS})"))
    firsts = keys.groupBy("key").agg(F.min("at").alias("first"), F.min(F.when(F.col("kind") == "whole", F.col("at"))).alias("shorter"), F.max("at").alias("last")).where("first <> last")
    # lines changed in one place are all near each other; with one character left out they are near the shorter line only
    other = F.when(F.col("kind") == "left out", F.col("shorter")).otherwise(F.col("first"))
    pairs = keys.join(firsts, "key").select("at", other.alias("other")).where("other < at").distinct()
    checked = pairs.join(texts, "at").join(texts.select(F.col("at").alias("other"), F.col("line").alias("other_line")), "other")
    return checked.where(F.levenshtein("line", "other_line", 1) >= 0).select("at.*").distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that equal a line before them, long lines also those with one edit.

    Before means a smaller doc_id, then a smaller line number; rows that share a doc_id come in the
    order of a hash of their texts. Equal rows count as one document. Adds `n_lines` and
    `n_dropped`. All rows stay; a text that loses all its lines becomes empty. Null texts
    and rows without doc_id stay as they are.
    Letter case and blanks at the ends of a line do not count.
    """
    shared_dir(docs.sparkSession)  # sets the folder of checkpoints
    line = F.col("line")
    hashed = lines_of(docs).select(*AT, F.xxhash64(line).alias("x"), F.xxhash64(F.lit(1), line).alias("y"), *[h.alias(f"half{k}") for k, h in enumerate(half_keys(line))])
    distinct = hashed.groupBy("x", "y").agg(F.min(F.struct(*AT)).alias("first"), *[F.first(f"half{k}").alias(f"half{k}") for k in range(4)]).drop("x", "y").transform(checkpointed)
    near = repeated_near(docs, distinct)
    kept = distinct.select("first.*").join(near, AT, "left_anti")
    kept = kept.groupBy("doc_id", F.col("text_hash").alias(HASH)).agg(F.collect_set("line_no").alias(KEPT))
    rest = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    # the lines take the place of the text, so that they are split once
    joined = docs.select(*rest).withColumns({LINES: F.split("text", "\n"), HASH: F.xxhash64("text")}).withColumn("text", F.lit("")).join(kept, ["doc_id", HASH], "left")
    structure = F.filter(F.transform(LINES, lambda line, i: F.when(~may_repeat(compared(line)), i)), lambda i: i.isNotNull())
    order = F.array_sort(F.concat(structure, F.coalesce(KEPT, F.array().cast("array<int>"))))
    left = F.when(F.col("doc_id").isNull(), F.col(LINES)).otherwise(F.transform(order, lambda i: F.get(LINES, i)))
    size = F.coalesce(F.size(F.when(F.col(LINES).isNotNull(), F.col(LINES))), F.lit(0))
    done = joined.withColumn(KEPT, left).withColumns({"n_lines": size, "n_dropped": size - F.coalesce(F.size(F.when(F.col(KEPT).isNotNull(), F.col(KEPT))), F.lit(0)), "text": F.array_join(KEPT, "\n")})
    return done.select(*rest, "n_lines", "n_dropped")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

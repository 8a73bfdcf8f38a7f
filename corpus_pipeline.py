"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps.
`run` writes every stage's result as Parquet below the shared folder and reads it back,
so that a stopped run loses one stage at most and no plan grows over the stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwork.llm.benchmark_leaks import mark_leaks
from reelwork.llm.language_id import identify, trained_on
from reelwork.llm.line_dedup import MIN_CHARS, drop_repeated_lines
from reelwork.llm.near_duplicates import duplicate_classes
from reelwork.llm.pieces import MODEL_FILE, encode_documents
from reelwork.session import new_work_dir

#: Probability that the likeliest language needs.
MIN_CONFIDENCE = 0.5


def packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns but doc_id and text in one, so that no name clashes with what a stage adds."""
    rest = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *rest).alias("_rest"))


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents again."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"_rest.{c}") for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a known language; without any labelled language, keep all."""
    model = trained_on(docs)
    if not model.languages:
        return docs
    return unpacked(identify(packed(docs), model).where(F.col("score") >= MIN_CONFIDENCE), docs)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents of which these leave no word or a scrap only.

    A scrap has fewer letters and digits than a line long enough to compare has characters,
    where more than that was dropped. As a document of its own it would match no copy.
    """
    found = drop_repeated_lines(packed(docs).withColumn("_chars", F.length("text")))
    left = F.length(F.regexp_replace("text", r"[^\p{L}\p{N}]+", ""))
    few_dropped = F.col("_chars") - F.length("text") < MIN_CHARS
    return unpacked(found.where((F.col("n_dropped") == 0) | (left >= MIN_CHARS) | (left > 0) & few_dropped), docs)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """The documents, with one row for each doc_id and text. Texts are only moved if any row is repeated."""
    repeated = docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1")
    return docs if repeated.isEmpty() else docs.dropDuplicates(["doc_id", "text"])


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies, and one of repeated rows."""
    docs = without_repeated_rows(docs)
    copies = duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = mark_leaks(packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return unpacked(found.where("size(leaked_items) = 0"), docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids, and the text that they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near copies", one_of_each_class),
    ("benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs

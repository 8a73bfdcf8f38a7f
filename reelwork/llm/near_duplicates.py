"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

Samples are grouped into bands, and texts that agree on a whole band share a bucket.
First each text is compared with the first one of each of its buckets, which links most
copies. Then all texts of a bucket that are not yet in one class are compared with each
other: in small buckets pair by pair, where candidates whose samples disagree too much are
dropped and the others are verified on the whole texts. Texts of large buckets are dealt
into blocks, and two blocks are compared at once by adding up the weights of common
shingles with a matrix product. Either way the weighted Jaccard similarity decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwork.llm.components import components
from reelwork.llm.text_arrays import gather_index, mix, slices, strings
from reelwork.llm.weighted_sampling import BANDS, COUNTER_BITS, ROWS, Sampler, layers, shingles, weights
from reelwork.llm.weighted_sampling import similarity as weighted_similarity
from reelwork.session import checkpointed, shared_dir

SIMILARITY = 0.8
#: Buckets of more texts than this are compared block by block.
SMALL_BUCKET = 9
#: Size of a block in characters, with TEXT_CHARS added for each text.
BLOCK_CHARS = 2_000_000
TEXT_CHARS = 1000
#: Shingles in more than this share of the texts are counted by matrix product, the others one by one.
FREQUENT = 1 / 32
#: Share of equal samples below which a pair is dropped. Samples agree as often as texts are alike, so a
#: pair at the limit of 0.8 falls below it about once in ten million times.
LEAST_AGREEMENT = 0.5
COUNTERS_IN_ROW = 256


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents hold a shingle, in a table of fixed size by hash. Tasks count; rows of counters are summed by Spark."""
    schema = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("counts", T.BinaryType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            texts = strings(batch.column(0))
            for lo, hi in slices(texts):
                total += np.bincount((shingles(texts[lo:hi])[0] >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        rows = total.reshape(-1, COUNTERS_IN_ROW)
        used = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([rows[k].tobytes() for k in used], pa.binary())], schema.names)

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in rows["counts"].to_pylist())
        return pa.table({"at": pa.array([rows["at"][0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    table = np.zeros((1 << COUNTER_BITS) // COUNTERS_IN_ROW * COUNTERS_IN_ROW, np.int64).reshape(-1, COUNTERS_IN_ROW)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("at").applyInArrow(add, schema).collect():  # at most 2**COUNTER_BITS counters
        table[row["at"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()


def signatures(docs: DataFrame, frequency: Broadcast) -> DataFrame:
    """(id, copy, bands, samples) of documents that have a word: digest of the text, band keys, one byte of every sample."""
    schema = T.StructType([T.StructField("id", docs.schema["doc_id"].dataType), T.StructField("copy", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("samples", T.ArrayType(T.ByteType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in batches:
            texts = strings(batch.column(1))
            for lo, hi in slices(texts):
                found, repeats, offsets = shingles(texts[lo:hi])
                has = np.flatnonzero(np.diff(offsets))
                drawn = sampler.samples(found, weights(found, repeats, frequency.value), offsets)
                keys = np.zeros((BANDS, len(has)), np.uint64)
                for k in range(BANDS * ROWS):
                    keys[k // ROWS] = mix(keys[k // ROWS] + drawn[k] + np.uint64(k // ROWS))
                copies = [hashlib.blake2b(texts[lo + k].encode("utf-8", "replace"), digest_size=16).digest() for k in has]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(lo + has)),
                        pa.array(copies, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1) * BANDS, pa.int32()), pa.array(keys.T.ravel().view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1) * BANDS * ROWS, pa.int32()), pa.array((drawn.T >> np.uint64(56)).astype(np.uint8).ravel().view(np.int8))),
                    ],
                    schema.names,
                )

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(sign, schema)


def head_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each id and the first one of its bucket, from rows (key, id).

    Rows are dealt out by ranges of (key, id), so that a large bucket spreads over many
    tasks. The first id that each task sees of a bucket is paired with the first one of all.
    """
    kind = members.schema["id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind), T.StructField("key", T.LongType())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks().to_batches()[0]
            old = 0 if before is None else 1
            keys, ids = rows.columns
            plain = keys.to_numpy()
            opens = np.append(True, plain[1:] != plain[:-1])
            head = np.maximum.accumulate(np.where(opens, np.arange(len(plain)), 0))
            a = np.flatnonzero(~opens)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(head[a])), pa.nulls(len(a), pa.int64())], schema.names)
            edges = sorted(k for k in {0, int(head[-1])} if k >= old)
            if edges:  # buckets that may have begun in the task before or go on in the next one
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(edges)), pa.nulls(len(edges), ids.type), keys.take(pa.array(edges))], schema.names)
            before = rows.slice(int(head[-1]), 1)

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = members.select("key", "id").repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id").mapInArrow(link, schema)
    found = found.where("b is null or a <> b").distinct().transform(checkpointed)
    edges = found.where("b is null").select("key", "a")
    heads = edges.groupBy("key").agg(F.min("a").alias("b"))
    return found.where("b is not null").select("a", "b").union(edges.join(heads, "key").where("a <> b").select("a", "b")).distinct()


def common_weights(found: np.ndarray, weight: np.ndarray, owner: np.ndarray, texts: int, rows: int, begin: int) -> Iterator[tuple[int, np.ndarray]]:
    """The weight that the first `rows` texts share with those from `begin` on: (number of the first row, rows of sums).

    `found` has the distinct keys of each text in a row, `weight` their weights, the same for equal keys, and `owner` the number of the text.
    """
    _, first, code, counts = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
    of_key = weight[first]
    frequent = counts > max(texts * FREQUENT, 1)
    column = np.cumsum(frequent) - 1
    of_column = of_key[frequent].astype(np.float32)
    dense = np.zeros((texts, int(frequent.sum())), np.float32)
    often = frequent[code]
    dense[owner[often], column[code[often]]] = 1
    rare = ~often & (counts[code] > 1)
    code, owner = code[rare], owner[rare]
    held, holders = code[owner >= begin], owner[owner >= begin] - begin
    order = np.argsort(held, kind="stable")
    held, holders = held[order], holders[order]
    step = 256
    for lo in range(0, rows, step):
        hi = min(lo + step, rows)
        common = (dense[lo:hi] * of_column) @ dense[begin:].T
        a, b = np.searchsorted(owner, [lo, hi])
        first, last = np.searchsorted(held, code[a:b], "left"), np.searchsorted(held, code[a:b], "right")
        at = np.repeat(owner[a:b] - lo, last - first) * (texts - begin) + holders[gather_index(first, last - first)]
        yield lo, common + np.bincount(at, np.repeat(of_key[code[a:b]], last - first), common.size).reshape(common.shape)


def spanning_links(found: np.ndarray, weight: np.ndarray, sizes: np.ndarray, label: np.ndarray, rows: int, similarity: float) -> list[tuple[int, int]]:
    """Links between the first `rows` texts and the others, or among all if there are no others, as many as it takes to join the classes of similar texts."""
    begin = rows if rows < len(sizes) else 0
    links, label = [], label.copy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    total = np.bincount(owner, weight, len(sizes))
    for lo, common in common_weights(found, weight, owner, len(sizes), rows, begin):
        alike = common / (total[lo : lo + len(common), None] + total[begin:] - common) >= similarity
        for row in np.flatnonzero((alike & (label[lo : lo + len(common), None] != label[begin:])).any(1)):
            others = begin + np.flatnonzero(alike[row] & (label[begin:] != label[lo + row]))
            classes, first = np.unique(label[others], return_index=True)
            links += [(lo + int(row), int(k)) for k in others[first]]
            label[np.isin(label, classes)] = label[lo + row]
    return links


def block_links(members: DataFrame, texts: DataFrame, frequency: Broadcast, similarity: float) -> DataFrame:
    """Links (a, b) that join the classes of all similar texts that share a bucket, from rows (key, id, class_id, n) of buckets of n texts.

    A text's block belongs to its largest bucket, so that texts which share many buckets
    lie in few blocks. Two blocks are compared once if any bucket has texts in both.
    """
    kind = members.schema["id"].dataType
    home = members.groupBy("id").agg(F.max(F.struct("n", "key")).getField("key").alias("home"), F.first("class_id").alias("class_id"))
    home = home.join(texts.groupBy(F.col("doc_id").alias("id")).agg(F.first("text").alias("text")), "id").transform(checkpointed)
    blocks = home.groupBy("home").agg(F.ceil(F.sum(F.length("text") + TEXT_CHARS) / BLOCK_CHARS).alias("blocks"))
    dealt = home.join(blocks, "home").withColumn("block", F.struct("home", F.pmod(F.xxhash64("id"), "blocks").alias("part")))
    held = members.select("key", "id").join(dealt.select("id", "block"), "id").select("key", "block").distinct().transform(checkpointed)
    pairs = held.withColumnRenamed("block", "one").join(held.withColumnRenamed("block", "two"), "key").where("one <= two").select("one", "two").distinct()
    sent = pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block")).join(dealt.select("block", "id", "class_id", "text"), "block")
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("other", "ascending")]).combine_chunks()
        own = strings(rows["text"])
        parts = [layers(*shingles(own[lo:hi]), frequency.value) for lo, hi in slices(own)]
        found, weight, sizes = (np.concatenate([part[k] for part in parts]) for k in range(3))
        label = np.unique(rows["class_id"].to_numpy(), return_inverse=True)[1]
        links = np.array(spanning_links(found, weight, sizes, label, rows.num_rows - sum(rows["other"].to_pylist()), similarity), np.int64).reshape(-1, 2)
        return pa.table({side: rows["id"].take(pa.array(links[:, k])) for k, side in enumerate("ab")})

    return sent.select("one", "two", "id", "class_id", "text", (F.col("block") != F.col("one")).alias("other")).groupBy("one", "two").applyInArrow(compare, schema)


def verified(pairs: DataFrame, texts: DataFrame, frequency: Broadcast, similarity: float) -> DataFrame:
    """The pairs whose whole texts, given as (doc_id, text), are similar enough, by weighted Jaccard similarity."""
    kind = pairs.schema["a"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x for pair in zip(strings(batch.column(2)), strings(batch.column(3))) for x in pair]
            good = np.zeros(batch.num_rows, bool)
            for row in range(0, batch.num_rows, 64):
                found, repeats, offsets = shingles(texts[2 * row : 2 * row + 128])
                weight = weights(found, repeats, frequency.value)
                sides = [(found[a:b], weight[a:b]) for a, b in zip(offsets, offsets[1:])]
                for k in range(0, len(sides), 2):
                    good[row + k // 2] = weighted_similarity(sides[k], sides[k + 1]) >= similarity
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(good)) for k in (0, 1)], schema.names)

    sides = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(compare, schema)


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) of all documents: class_id is the least doc_id among linked near copies.

    Texts are linked when the weighted Jaccard similarity of their five-word shingles is at least `similarity`.
    A document without a word, without text or without near copies is a class of its own. Rows
    without doc_id have no class. Rows with the same doc_id count as one document.
    """
    shared_dir(docs.sparkSession)  # sets the folder of checkpoints
    frequency = docs.sparkSession.sparkContext.broadcast(document_frequencies(docs))  # of a fixed size
    signed = signatures(docs, frequency).transform(checkpointed)
    texts = signed.groupBy("copy").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("samples").alias("samples"))
    texts = texts.transform(checkpointed)
    members = texts.select("id", F.explode("bands").alias("key"))
    samples = texts.groupBy("id").agg(F.first("samples").alias("samples"))
    agreement = F.expr("size(filter(zip_with(samples_a, samples_b, (x, y) -> x = y), same -> same))")

    def likely(pairs: DataFrame) -> DataFrame:
        a, b = (samples.select(F.col("id").alias(side), F.col("samples").alias(f"samples_{side}")) for side in "ab")
        return pairs.join(a, "a").join(b, "b").where(agreement >= LEAST_AGREEMENT * BANDS * ROWS).select("a", "b").transform(checkpointed)

    pairs = head_pairs(members).transform(checkpointed)
    in_buckets = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    compared = docs.select("doc_id", "text").join(in_buckets, "doc_id", "left_semi").transform(checkpointed)
    links = verified(likely(pairs), compared, frequency, similarity).transform(checkpointed)
    classes = components(links)
    shared = members.join(in_buckets.withColumnRenamed("doc_id", "id"), "id").join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id")).distinct().transform(checkpointed)
    # in buckets of two, both texts have been compared
    mixed = shared.groupBy("key").agg(F.count("*").alias("n"), F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("n > 2 and least <> most").select("key", "n")
    mixed = shared.join(mixed, "key").transform(checkpointed)
    small = mixed.where(F.col("n") <= SMALL_BUCKET)
    a, b = (small.select("key", F.col("id").alias(side), F.col("class_id").alias(f"class_{side}")) for side in "ab")
    others = a.join(b, (a["key"] == b["key"]) & (F.col("a") > F.col("b")) & (F.col("class_a") != F.col("class_b"))).select("a", "b").distinct()
    further = verified(likely(others), compared, frequency, similarity).union(block_links(mixed.where(F.col("n") > SMALL_BUCKET), compared, frequency, similarity))
    linked = components(links.union(further))
    of_text = texts.select("copy", "id").join(linked, "id", "left").select("copy", F.coalesce("class_id", "id").alias("class_id"))
    classes = signed.select("id", "copy").join(of_text, "copy").groupBy("id").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))

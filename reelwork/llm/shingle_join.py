"""Texts that share most of their word shingles, joined through trees over count vectors.

A text's shingles are hashed into groups, and the numbers of shingles in the groups are a
point. Two texts have at most the summed minima of their coordinates in common, and a
text and all points below a node of an R-tree at most the summed minima with the
node's upper corner. Texts for which a tree has no other point within this bound are done; those of
the others are sent for, and the pairs within the bound are verified on the whole sets.

One tree over all texts would have to be searched from every task, so texts are dealt to many
small ones first. Ordered from rare to frequent, two similar sets share one of their first
shingles (as many as may be missing in the other, and one), so a tree is made for each set of
texts that have one of these in common. Nothing is lost thereby, whatever the frequencies are.

A text is in several trees as a rule. It is first sent to its largest one only; similar texts are mostly in
one class after that, and the other trees get texts that have a near point of another class there.

Texts with equal sets count once. Large trees are dealt into parts: first each part is
searched by itself, then texts outside the largest class meet the texts of all parts.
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
from reelwork.llm.slots import maybe_wanted
from reelwork.llm.text_arrays import code_points, mix, slices, span_hashes, strings, word_spans
from reelwork.session import checkpointed, new_work_dir

SHINGLE = 4
#: Common shingles of two linked texts in percent of all that either has.
PERCENT = 85
GROUPS = 64
#: Children of a node of the tree.
FAN_OUT = 16
#: Texts and characters in a part of a large tree, about.
PART_TEXTS = 500
PART_CHARS = 8_000_000
#: Shingle frequencies are counted by hash in a table of 2**COUNTER_BITS counters, whatever the size of the corpus.
COUNTER_BITS = 20
COUNTERS_IN_ROW = 1024


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of the distinct shingles of every text in a row, and the offset of each text.

    Words are what stands between blanks, with A-Z in lower case. A text of fewer than SHINGLE words has one shingle of all its words.
    """
    points, offsets = code_points(texts)
    points = np.where((points >= 65) & (points <= 90), points + 32, points)
    starts, ends, owner = word_spans(points, offsets, (points != 32) & ((points < 9) | (points > 13)))
    words = span_hashes(points, starts, ends)
    counts = np.bincount(owner, minlength=len(texts))
    position = np.arange(len(words)) - (np.cumsum(counts) - counts)[owner]
    left = counts[owner] - position
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    found = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        found = mix(found + np.where(left > k, padded[k : k + len(words)], np.uint64(0)))
    whole = (left >= SHINGLE) | (position == 0)
    found, owner = found[whole], owner[whole]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)]
    return found[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def counter_of(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts the shingles of each counter occur. Tasks count, and Spark adds up rows of counters."""
    schema = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("counts", T.BinaryType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            texts = strings(batch.column(0))
            for lo, hi in slices(texts):
                total += np.bincount(counter_of(shingle_sets(texts[lo:hi])[0]), minlength=len(total)).astype(np.uint32)
        rows = total.reshape(-1, COUNTERS_IN_ROW)
        used = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([rows[k].tobytes() for k in used], pa.binary())], schema.names)

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in rows["counts"].to_pylist())
        return pa.table({"at": pa.array([rows["at"][0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    table = np.zeros(((1 << COUNTER_BITS) // COUNTERS_IN_ROW, COUNTERS_IN_ROW), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("at").applyInArrow(add, schema).collect():  # 2**COUNTER_BITS counters at most
        table[row["at"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()


def count_vectors(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles of every set fall into each group, in a row for each set."""
    at = np.repeat(np.arange(len(sizes)), sizes) * GROUPS + (found % np.uint64(GROUPS)).astype(np.int64)
    return np.bincount(at, minlength=len(sizes) * GROUPS).reshape(len(sizes), GROUPS).astype(np.int32)


def first_shingles(found: np.ndarray, offsets: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of every text, one more than a similar text can lack, and how many they are."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((found, frequency[counter_of(found)], owner))
    taken = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
    rank = np.arange(len(found)) - np.repeat(offsets[:-1], sizes)
    return found[order][rank < taken[owner]], taken


def described(docs: DataFrame, frequency: Broadcast, percent: int) -> DataFrame:
    """(doc_id, text_hash, chars, n_shingles, set_no, counts, keys): size, digest and count vector of every text's set, and its rarest shingles."""
    given = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"), "text")
    added = [T.StructField("n_shingles", T.LongType()), T.StructField("set_no", T.LongType()), T.StructField("counts", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))]
    schema = T.StructType([*given.schema.fields[:3], *added])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column(3))
            for lo, hi in slices(texts):
                found, offsets = shingle_sets(texts[lo:hi])
                keys, taken = first_shingles(found, offsets, frequency.value, percent)
                digests = b"".join(hashlib.blake2b(found[a:b].tobytes(), digest_size=8).digest() for a, b in zip(offsets, offsets[1:]))
                counts = [row.tobytes() for row in count_vectors(found, np.diff(offsets))]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken)), pa.int32()), pa.array(keys.view(np.int64)))
                columns = [*batch.slice(lo, hi - lo).columns[:3], pa.array(np.diff(offsets), pa.int64()), pa.array(np.frombuffer(digests, np.int64)), pa.array(counts, pa.binary()), lists]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return given.mapInArrow(describe, schema)


class CountTree:
    """An R-tree over count vectors, packed from the points in the order given."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes)]  # upper corners and least sizes, from the points up to the root
        while len(counts) > 1:
            begins = np.arange(0, len(counts), FAN_OUT)
            counts, sizes = np.maximum.reduceat(counts, begins), np.minimum.reduceat(sizes, begins)
            self.levels.append((counts, sizes))

    def search(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The points that can be similar enough to a text with these counts."""
        nodes = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            corners, sizes = self.levels[level]
            common = np.minimum(corners[nodes], counts).sum(1)
            # similar sets have percent / (100 + percent) of their added sizes in common
            nodes = nodes[(100 + percent) * common >= percent * (size + sizes[nodes])]
            if level:
                nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1][1])]
        return nodes


def spanning_links(sets: list[np.ndarray], label: np.ndarray, asks: np.ndarray, answers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets of different classes, as many as it takes to join the classes.

    `asks` and `answers` tell which sets are looked up and which are found.
    """
    sizes = np.array([len(s) for s in sets])
    counts = count_vectors(np.concatenate(sets), sizes)
    points = np.flatnonzero(answers)
    points = points[np.lexsort((sizes[points], label[points]))]
    tree, label, links = CountTree(counts[points], sizes[points]), label.copy(), []
    for k in np.flatnonzero(asks):
        near = points[tree.search(counts[k], sizes[k], percent)]
        for other in near[label[near] != label[k]]:
            if label[other] == label[k]:
                continue
            place = np.minimum(np.searchsorted(sets[other], sets[k]), sizes[other] - 1)
            common = int((sets[other][place] == sets[k]).sum())
            if 100 * common >= percent * (sizes[k] + sizes[other] - common):
                links.append((int(k), int(other)))
                label[label == label[other]] = label[k]
    return links


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that never cut a group, the first column being the group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column(0).to_numpy()
        begin = int(np.searchsorted(groups, groups[-1]))
        if begin or held and held[-1].column(0)[0].as_py() != groups[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, begin)])
            held = []
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def with_near_point(members: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The members (tree, asks, answers, set_no, label, ...) for which their tree has a point of another label within the bound.

    `points` has (set_no, n_shingles, counts) of all sets. Members that ask meet those that answer.
    With a column `home`, sets of the same home are taken as compared.
    """
    schema = members.schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            group, sizes = rows["tree"].to_numpy(), rows["n_shingles"].to_numpy()
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32).reshape(-1, GROUPS)
            asks, answers, label = (rows[c].to_numpy() for c in ("asks", "answers", "label"))
            home = rows["home"].to_numpy() if "home" in schema.names else np.arange(len(group))
            near = np.zeros(len(group), bool)
            edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            for lo, hi in zip(edges, np.append(edges[1:], len(group))):
                found = lo + np.flatnonzero(answers[lo:hi])
                tree = CountTree(counts[found], sizes[found])
                for k in lo + np.flatnonzero(asks[lo:hi]):
                    others = found[tree.search(counts[k], sizes[k], percent)]
                    others = others[(label[others] != label[k]) & (home[others] != home[k])]
                    near[others] = True
                    near[k] |= len(others) > 0
            kept = rows.select(schema.names).filter(pa.array(near)).combine_chunks()
            yield from kept.to_batches()

    return members.join(points, "set_no").select(*schema.names, "n_shingles", "counts").repartition("tree").sortWithinPartitions("tree").mapInArrow(search, schema)


def search_trees(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) from rows (tree, asks, answers, set_no, label, text)."""
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            tree, asks, answers, number, label = (rows[c].to_numpy() for c in ("tree", "asks", "answers", "set_no", "label"))
            own = strings(rows["text"])
            sets: list[np.ndarray] = []
            for lo, hi in slices(own):
                found, offsets = shingle_sets(own[lo:hi])
                sets += [found[a:b] for a, b in zip(offsets, offsets[1:])]
            edges = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
            links = [(lo + a, lo + b) for lo, hi in zip(edges, np.append(edges[1:], len(tree))) for a, b in spanning_links(sets[lo:hi], label[lo:hi], asks[lo:hi], answers[lo:hi], percent)]
            ends = number[np.array(links, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, k]) for k in (0, 1)], schema.names)

    return members.repartition("tree").sortWithinPartitions("tree").mapInArrow(search, schema)


def without_repeats(rows: DataFrame) -> DataFrame:
    """(key, set_no, chars, n, parts) from rows (key, set_no, chars): of keys that the same sets have, one is kept, and none that one set has alone."""
    held = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("set_no").alias("head"), F.bit_xor(F.xxhash64("set_no")).alias("all"), F.sum("chars").alias("chars")).where("n > 1")
    kept = held.groupBy("n", "head", "all", "chars").agg(F.min("key").alias("key"))
    parts = F.greatest(F.ceil(F.col("n") / PART_TEXTS), F.ceil(F.col("chars") / PART_CHARS))
    return rows.join(kept.select("key", "n", parts.cast("int").alias("parts")), "key").select("key", "set_no", "chars", "n", "parts")


def without_subsets(buckets: DataFrame) -> DataFrame:
    """The buckets without those whose sets all have the same largest bucket, as they meet there."""
    largest = buckets.groupBy("set_no").agg(F.max(F.struct("n", "key")).getField("key").alias("largest"))
    inside = buckets.join(largest, "set_no").groupBy("key").agg(F.min("largest").alias("one"), F.max("largest").alias("other"))
    return buckets.join(inside.where("one = other and one <> key").select("key"), "key", "left_anti")


def points_of(rows: DataFrame) -> DataFrame:
    return rows.select("set_no", "n_shingles", "counts").dropDuplicates(["set_no"])


def keys_of_sets(rows: DataFrame) -> DataFrame:
    """(key, set_no, chars): the rare shingles of every set."""
    # a join on the key adds this filter to its own side, and the keys would be sent once with and once without it
    keys = rows.select("set_no", "chars", F.explode("keys").alias("key")).where("key is not null")
    return keys.repartition("key").groupBy("key", "set_no").agg(F.max("chars").alias("chars"))


def shared_buckets(rows: DataFrame, percent: int) -> DataFrame:
    """(key, set_no, chars, n, parts): sets that have a rare shingle in common, in small trees only those with a point of another one near them."""
    shared = without_repeats(keys_of_sets(rows)).transform(checkpointed)
    small = shared.where("parts = 1").select(F.col("key").alias("tree"), F.lit(True).alias("asks"), F.lit(True).alias("answers"), "set_no", F.col("set_no").alias("label"), "chars")
    near = with_near_point(small, points_of(rows), percent).withColumnRenamed("tree", "key").transform(checkpointed)
    return without_subsets(without_repeats(near).union(shared.where("parts > 1")).transform(checkpointed)).transform(checkpointed)


def with_texts(members: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(tree, asks, answers, set_no, label, text): the members with the texts of their sets."""
    one = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("one")
    named = rows.join(members.select("set_no").distinct(), "set_no", "left_semi").groupBy("set_no").agg(one)
    wanted = members.join(named, "set_no").select("tree", "asks", "answers", "set_no", "label", F.col("one.doc_id").alias("of"), F.col("one.text_hash").alias("hash")).transform(checkpointed)
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    likely = maybe_wanted(own, F.col("text_hash"), wanted, F.col("hash"))
    found = likely.join(wanted, (likely["text_hash"] == wanted["hash"]) & likely["doc_id"].eqNullSafe(wanted["of"]))
    return found.select("tree", "asks", "answers", "set_no", "label", "text")


def with_home(members: DataFrame) -> DataFrame:
    """The members (tree, set_no, n, ...) with `home`, the largest tree of their set."""
    return members.join(members.groupBy("set_no").agg(F.max(F.struct("n", "tree")).getField("tree").alias("home")), "set_no")


def left_to_compare(members: DataFrame, links: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The members whose tree has a near point of another class and another home, once the links within homes are known."""
    classes = components(links).withColumnRenamed("id", "set_no")
    labelled = members.drop("label").join(classes, "set_no", "left").withColumn("label", F.coalesce("class_id", "set_no")).drop("class_id")
    return with_near_point(labelled, points, percent)


def members_across_parts(buckets: DataFrame, classes: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Members of trees that link the parts of large trees: sets outside a tree's largest class are looked up in every part."""
    large = buckets.where("parts > 1").join(classes.withColumnRenamed("id", "set_no"), "set_no", "left").withColumn("label", F.coalesce("class_id", "set_no"))
    sizes = large.groupBy("key", "label").agg(F.count("*").alias("n"))
    most = sizes.groupBy("key").agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("n"))
    mixed = most.where("n > most.n").select("key", F.col("most.label").alias("largest"), F.ceil((F.col("n") - F.col("most.n")) / PART_TEXTS).cast("int").alias("rest_parts"))
    rows = large.join(mixed, "key").withColumn("hash", F.xxhash64("set_no")).transform(checkpointed)
    part, rest = F.pmod("hash", "parts").cast("int"), F.pmod("hash", "rest_parts").cast("int")
    answers = rows.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("rest_parts") - 1)).alias("rest"), F.lit(False).alias("asks"))
    asks = rows.where("label <> largest").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), rest.alias("rest"), F.lit(True).alias("asks"))
    both = answers.unionByName(asks)
    members = both.select(F.xxhash64("key", "part", "rest").alias("tree"), "asks", (~F.col("asks")).alias("answers"), "set_no", "label")
    return with_near_point(members, points, percent)


def shingle_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of all rows: the least doc_id that links between similar texts lead to.

    Two texts are linked when they share `percent` of all distinct shingles that either
    has. A text without words, or null, has none and is linked with nothing. Rows without
    doc_id link others, and have a component if one of these has a doc_id. Rows that share a
    doc_id are linked by their own texts only.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "rare-shingles")
    frequency = spark.sparkContext.broadcast(shingle_frequencies(docs))  # of a fixed size
    described(docs, frequency, percent).write.parquet(folder)
    with_keys = spark.read.parquet(folder)
    rows = with_keys.drop("keys").transform(checkpointed)
    buckets = shared_buckets(with_keys, percent)
    # the rare shingles take most of the room and have served their purpose
    spark.createDataFrame([], with_keys.schema).write.mode("overwrite").parquet(folder)
    in_parts = not buckets.where("parts > 1").isEmpty()
    part = F.pmod(F.xxhash64("set_no"), "parts")
    within = buckets.select(F.xxhash64("key", part).alias("tree"), F.lit(True).alias("asks"), F.lit(True).alias("answers"), "set_no", F.col("set_no").alias("label"), "n")
    if in_parts:
        within = with_near_point(within, points_of(rows), percent).transform(checkpointed)
    within = with_home(within).transform(checkpointed)
    links = search_trees(with_texts(within.where("tree = home"), docs, rows), percent).distinct().transform(checkpointed)
    left = left_to_compare(within, links, points_of(rows), percent).transform(checkpointed)
    links = links.union(search_trees(with_texts(left, docs, rows), percent)).distinct().transform(checkpointed)
    if in_parts:
        across = members_across_parts(buckets, components(links), points_of(rows), percent).transform(checkpointed)
        links = links.union(search_trees(with_texts(across, docs, rows), percent)).distinct().transform(checkpointed)
    found = rows.select("doc_id", "n_shingles", "set_no").join(components(links).withColumnRenamed("id", "set_no"), "set_no", "left")
    found = found.withColumn("class_id", F.when(F.col("n_shingles") > 0, F.coalesce("class_id", "set_no")))
    least = found.where("class_id is not null").groupBy("class_id").agg(F.min("doc_id").alias("component_id"))
    found = found.join(least, "class_id", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of similar texts that each document belongs to."""
    return shingle_components(spark.read.parquet(f"{folder}/documents.parquet"))

"""Components of similar texts against a comparison of all pairs."""

import glob
import random
import re

import numpy as np
import pytest

from reelwork.llm import shingle_join
from reelwork.llm.shingle_join import CountTree, shingle_components
from reelwork.session import shared_dir


def plain_set(text: str | None) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^ \t-\r]+", text or "")]
    return frozenset(tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))) if words else frozenset()


def plain_components(rows: list[tuple]) -> list[tuple]:
    sets = [plain_set(text) for _, text in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
                label = [label[b] if x == label[a] else x for x in label]
    least = {x: min((i for (i, _), y in zip(rows, label) if x == y and i is not None), default=None) for x in set(label)}
    return [(i, len(s), least[x] if s else i) for (i, _), s, x in zip(rows, sets, label)]


def changed(choose: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[choose.randrange(len(words))] = f"n{choose.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("part_texts", [500, 20])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, part_texts):
    """Groups of copies at all distances, texts of few words, equal sets, odd rows; also with trees in many parts."""
    monkeypatch.setattr(shingle_join, "PART_TEXTS", part_texts)
    choose = random.Random(8)
    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "TWO words", "a b c d", "a b c d a b c d a b c d", "b c d a b c d a b c d a", "É b c d", "é b c d"]
    for size, copies in ((60, 70), (200, 40), (30, 30), (12, 20)):
        base = [f"w{choose.randrange(5000)}" for _ in range(size)]
        texts += [changed(choose, base, choose.randint(0, size // 20 + 1)) for _ in range(copies)]
    rows = list(enumerate(texts))
    choose.shuffle(rows)
    rows += [(None, texts[20]), (None, "no id"), (3, "other text of three"), (7, texts[7]), (7, texts[7])]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, component_id string")
    found = sorted(map(tuple, shingle_components(docs).collect()), key=str)
    assert found == sorted(plain_components(rows), key=str)
    assert shingle_components(docs.limit(0)).count() == 0


def test_tree_finds_every_point_within_the_bound():
    random_counts = np.random.default_rng(2).integers(0, 9, (700, 8))
    sizes = random_counts.sum(1)
    tree = CountTree(random_counts, sizes)
    for k in range(0, 700, 7):
        common = np.minimum(random_counts, random_counts[k]).sum(1)
        assert tree.search(random_counts[k], sizes[k], 85).tolist() == np.flatnonzero(185 * common >= 85 * (sizes[k] + sizes)).tolist()


def test_texts_that_meet_in_many_trees_are_compared_once(spark):
    """Similar sets with several rare shingles in common; one pair meets outside the homes of its sets only."""
    counts, other = (np.eye(1, shingle_join.GROUPS, k, dtype=np.int32).tobytes() for k in (0, 1))
    points = spark.createDataFrame([(1, 1, counts), (2, 1, counts), (3, 1, counts), (4, 1, counts), (5, 1, other)], "set_no long, n_shingles long, counts binary")
    trees = {10: (3, [1, 2, 3]), 11: (2, [1, 2]), 12: (2, [3, 4]), 13: (2, [4, 5])}
    rows = [(tree, True, True, k, k, n) for tree, (n, sets) in trees.items() for k in sets]
    members = shingle_join.with_home(spark.createDataFrame(rows, "tree long, asks boolean, answers boolean, set_no long, label long, n long"))
    assert {(r.set_no, r.home) for r in members.collect()} == {(1, 10), (2, 10), (3, 10), (4, 13), (5, 13)}
    left = shingle_join.left_to_compare(members, spark.createDataFrame([(1, 2)], "a long, b long"), points, 85)
    assert sorted((r.tree, r.set_no) for r in left.collect()) == [(12, 3), (12, 4)]


def test_rare_shingles_are_sent_once(spark, tmp_path):
    """The count of a shingle's sets and the join with it read the same exchange."""
    path = str(tmp_path / "rows")
    spark.createDataFrame([(k, 9, [k // 2, 100 + k]) for k in range(20)], "set_no long, chars long, keys array<long>").write.parquet(path)
    shared = shingle_join.without_repeats(shingle_join.keys_of_sets(spark.read.parquet(path)))
    assert sorted((r.key, r.set_no) for r in shared.collect()) == [(k // 2, k) for k in range(20)]
    assert shared._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("ReusedExchange") >= 1


def test_rare_shingles_are_not_kept(spark):
    """They take most of the room of what is written between the steps."""
    def folders():
        return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/rare-shingles-*"))

    before = folders()
    docs = spark.createDataFrame([(k, f"a b c d e f g h i j k l m n {k // 2}") for k in range(8)], "doc_id long, text string")
    assert shingle_components(docs).count() == 8
    (folder,) = folders() - before
    assert spark.read.parquet(folder).count() == 0

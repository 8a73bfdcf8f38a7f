"""Periodic runs against a search through all periods and places."""

import hashlib
import random

import numpy as np

from reelwork.llm.periodic_runs import run_report, runs_of_texts, with_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive(choose: random.Random) -> str:
    words: list[str] = []
    while len(words) < choose.randint(0, 400):
        part = [choose.choice("abcdefgh"[: choose.randint(1, 8)]) for _ in range(choose.randint(1, 60))]
        words += (part * choose.randint(1, 7))[: choose.randint(1, 300)]
    return choose.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_a_search_through_all_periods():
    choose = random.Random(5)
    texts = [repetitive(choose) for _ in range(400)]
    for lo in range(0, len(texts), 40):
        found, counts, left = runs_of_texts(texts[lo : lo + 40])
        at = 0
        for text, n, kept in zip(texts[lo : lo + 40], counts, left):
            words = text.split()
            runs = plain_runs(words)
            assert [tuple(r) for r in found[at : at + n].tolist()] == runs
            at += n
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert kept == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_periods_and_texts_of_one_word():
    period = [f"w{k}" for k in range(5000)]
    found, counts, _ = runs_of_texts(["x " * 100_000, " ".join(period * 4 + ["end"]), " ".join(period * 3)])
    assert found.tolist() == [[0, 100_000, 1], [0, 20_000, 5000]] and counts.tolist() == [1, 1, 0]


def test_words_that_fool_a_sum_of_powers():
    """In this sequence of two words, blocks with equal sums of powers modulo 2**64 are different."""
    bits = [bin(k).count("1") & 1 for k in range(1 << 13)]
    words = ["ab"[b] for b in bits]
    assert [tuple(r) for r in runs_of_texts([" ".join(words)])[0].tolist()] == plain_runs(words[:64]) == []
    twice = np.tile(words[: 1 << 11], 4).tolist()
    assert [0, len(twice), 1 << 11] in runs_of_texts([" ".join(twice)])[0].tolist()


def test_report_of_odd_rows(spark):
    rows = [(None, "a b " * 4, 1), (1, None, 1), (2, "", 1), (3, " \n", 1), (4, "a\u00a0a " * 6, 1), (4, "a\u00a0a " * 6, 1), (5, "one two three", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, RUNS int")
    report = run_report(docs)
    found = sorted(map(tuple, report.collect()), key=str)
    empty = hashlib.sha256(b"").hexdigest()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    none = (0, None, None, None, None, empty)
    wanted = [
        (None, 1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("a b")), (1, *none, empty), (2, *none, empty), (3, *none, empty),
        *[(4, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("a\u00a0a"))] * 2, (5, *none, sha("one two three")),
    ]
    assert found == sorted(wanted, key=str)
    assert with_runs(docs.limit(0)).count() == 0 and with_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]

"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from reelwork.llm.spelling_variants import spelling_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b))) if len(b) == len(a) + 1 else False


def plain_forms(texts: list[str | None]) -> set[tuple]:
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    lower = [re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), r) for r in runs]
    count = {w: n for w, n in Counter(lower).items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}


def test_forms_equal_a_comparison_of_all_words(spark):
    choose = random.Random(3)
    stems = ["".join(choose.choice("aabetéÉ×") for _ in range(choose.randint(4, 9))) for _ in range(60)]
    words = []
    for _ in range(12_000):
        word = stems[min(int(choose.expovariate(0.1)), len(stems) - 1)]
        for _ in range(choose.choice([0, 0, 0, 1, 1, 2])):
            k = choose.randrange(len(word))
            word = choose.choice([word[:k] + word[k + 1 :], word[:k] + "e" + word[k:], word[:k] + "b" + word[k + 1 :]]) or "x"
        words.append(word.upper() if choose.random() < 0.1 else word)
    texts = [None, "", "123 中文", *[" ".join(words[k : k + 40]) for k in range(0, len(words), 40)], *["A" * 30_000] * 3, *["a" * 29_999 + "b"] * 7]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling_forms(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, found.collect()))
    wanted = plain_forms(texts)
    assert len(rows) == len(set(rows)) == len(wanted) > 300 and set(rows) == wanted
    assert any(root != form for _, form, root, *_ in rows if form)
    assert spelling_forms(docs.limit(3)).count() == 0

"""Text operators as Spark jobs over small made-up documents, odd rows among them."""

import os
import random
import subprocess
import sys
import tempfile

import pytest

import corpus_pipeline
from reelwork.llm import benchmark_leaks, compression_rules, language_id, line_dedup, near_duplicates, personal_data, quality_model, secret_scan, toxicity
from reelwork.llm.components import components
from reelwork.llm.labelled import labelled_sample
from reelwork.llm.weighted_sampling import shingles, weights

SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, spans string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang), with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, lang, None if t is None else len(t), "own", "own") for i, t, lang in rows], SCHEMA)


def prose(seed: int, words: int) -> str:
    choose = random.Random(seed)
    return " ".join("".join(choose.choice("abdeilnorst") for _ in range(choose.randint(2, 9))) for _ in range(words))


ODD = [(None, "no id", "en"), (1, None, None), (2, "", "en"), (3, "!!!", None), (4, "same row", "en"), (4, "same row", "en"), (5, prose(5, 60_000), "en")]


@pytest.mark.parametrize("rows", [[], ODD])
def test_every_operator_keeps_odd_rows(spark, rows):
    docs = documents(spark, rows)
    labelled = docs.selectExpr("doc_id", "text", "n_chars", "cast(doc_id % 2 as int) label")
    benchmark = spark.createDataFrame([(1, None), (2, prose(9, 30))], "item_id long, text string")
    results = [
        compression_rules.apply_rules(docs),
        personal_data.find_personal_data(docs),
        secret_scan.find_secrets(docs),
        language_id.identify(docs, language_id.trained_on(docs)),
        quality_model.score(docs, quality_model.train(labelled)),
        toxicity.rate(docs, toxicity.train(labelled)),
        benchmark_leaks.mark_leaks(docs, benchmark),
        line_dedup.drop_repeated_lines(docs),
        near_duplicates.duplicate_classes(docs),
    ]
    for found in results:
        assert found.count() == len(rows)


def test_labelled_sample_takes_each_document_once_and_counts_all(spark):
    docs = documents(spark, [*ODD, *[(k, "text", "en") for k in range(10, 1010)]])
    labels = spark.createDataFrame([(None, 1), (1, None), (2, 0), (4, 1), (4, 1), (5, 7), *[(k, 0) for k in range(10, 1010)]], "doc_id long, label int")
    sample, counts = labelled_sample(docs, labels, 200)
    rows = [(r.doc_id, r.label) for r in sample.collect()]
    assert counts == {0: 1001, 1: 1}
    assert len(rows) == len(set(rows)) and (4, 1) in rows and 120 < len(rows) < 280
    assert labelled_sample(docs.limit(0), labels, 200)[0].count() == labelled_sample(docs, labels.limit(0), 200)[0].count() == 0


def within_one_edit(a: str, b: str) -> bool:
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]


def test_line_dedup_equals_comparing_all_lines(spark):
    choose = random.Random(4)
    base = ["".join(choose.choice("abcdé ") for _ in range(choose.randint(18, 40))) for _ in range(25)] + ["", "}", "- - -", "Menu", "menu "]

    def changed(line: str) -> str:
        for _ in range(choose.choice([0, 0, 1, 1, 2]) if len(line) > 10 else 0):
            k = choose.randrange(len(line))
            line = line[:k] + choose.choice(["", "x", "y" + line[k]]) + line[k + 1 :]
        return line

    rows = [(i, "\n".join(changed(choose.choice(base)) for _ in range(choose.randint(0, 5))), "en") for i in range(80)]
    seen, want = [], {}
    for i, text, _ in rows:
        kept = []
        for raw in text.split("\n"):
            line = raw.strip(" ").lower()
            long = len(line) >= line_dedup.MIN_CHARS
            near = long and any(within_one_edit(line, other) for other in seen if len(other) >= line_dedup.MIN_CHARS)
            if not (near or line in seen and any(map(str.isalnum, line))):
                kept.append(raw)
            seen.append(line)
        want[i] = "\n".join(kept)
    found = line_dedup.drop_repeated_lines(documents(spark, rows))
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_copies_leave_no_scraps_of_lines(spark):
    text = "A line that is long enough to compare.\nShort one.\n\nAnother line that is long enough."
    verse = "A line that is long enough to compare.\nnew words\nin short lines\nthat stay"
    rows = [(1, text), (2, text), (3, text.replace("Short one", "Short two")), (4, verse), (5, "Short one.\nHello Bob"), (6, ""), (7, None)]
    found = corpus_pipeline.new_lines(spark, documents(spark, [(i, t, "en") for i, t in rows]), "")
    assert {r.doc_id: r.text for r in found.collect()} == {1: text, 4: verse.partition("\n")[2], 5: "Hello Bob", 6: "", 7: None}


def test_near_copies_share_a_class(spark):
    rows = []
    for k in range(12):
        words = prose(k, 300).split()
        rows.append((10 * k, " ".join(words), "en"))
        rows.append((10 * k + 1, " ".join(words), "en"))
        rows.append((10 * k + 2, " ".join([*words[:150], "changed", *words[151:]]), "en"))
        rows.append((10 * k + 3, " ".join(w if i % 20 else "other" for i, w in enumerate(words)), "en"))
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(spark, rows)).collect()}
    assert found == {i: i if i % 10 == 3 else i // 10 * 10 for i, _, _ in rows}


def test_near_copies_are_found_anywhere_in_a_large_group_of_similar_texts(spark):
    choose, base = random.Random(6), prose(1, 300).split()

    def changed(words: list[str], places: int) -> list[str]:
        words = list(words)
        for at in choose.sample(range(len(words)), places):
            words[at] = f"w{choose.randrange(10**9)}"
        return words

    texts = [changed(base, 5) for _ in range(600)]
    for k in range(100):
        texts[599 - k] = changed(texts[k], 6)
    docs = documents(spark, [(k, " ".join(t), "en") for k, t in enumerate(texts)])
    frequency, held = near_duplicates.document_frequencies(docs), []
    for t in texts:
        found, repeats, _ = shingles([" ".join(t)])
        held.append(dict(zip(found.tolist(), weights(found, repeats, frequency).tolist())))
    totals = [sum(x.values()) for x in held]
    want, plainly_alike = list(range(len(texts))), 0
    for b in range(len(texts)):
        for a in range(b):
            both = held[a].keys() & held[b].keys()
            common = sum(min(held[a][x], held[b][x]) for x in both)
            alike = common / (totals[a] + totals[b] - common) >= near_duplicates.SIMILARITY
            plainly_alike += not alike and len(both) / (len(held[a]) + len(held[b]) - len(both)) >= near_duplicates.SIMILARITY
            if want[a] != want[b] and alike:
                low, high = sorted((want[a], want[b]))
                want = [low if k == high else k for k in want]
    assert 50 <= len(texts) - len(set(want)) < 300 and plainly_alike
    found = near_duplicates.duplicate_classes(docs)
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(want))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.id: r.class_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)}


def test_languages_are_told_apart_on_unseen_texts(spark):
    texts = {"en": "the house of the old man and the sea was on this hill", "de": "das haus und der alte mann auf dem berg ist nicht weit"}
    model = language_id.train(documents(spark, [(k, text, lang) for k, (lang, text) in enumerate(texts.items())]))
    assert language_id.predict(model, ["that man and the house", "der mann und das haus", "12 !"])[0] == ["en", "de", "und"]


def test_labels_are_learnt_for_unseen_texts(spark):
    choose, known = random.Random(8), prose(0, 300).split()  # texts of one language share their words
    rows = []
    for k in range(400):
        words = choose.choices(known, k=120)
        words[choose.randrange(120)] = "nastyword" if k % 2 else "harmless"
        rows.append((k, " ".join(words), "en"))
    labelled = documents(spark, rows).selectExpr("doc_id", "text", "n_chars", "cast(doc_id % 2 as int) label")
    unseen = labelled.where("doc_id >= 360")
    network = toxicity.train(labelled.where("doc_id < 360"))
    right = toxicity.rate(unseen, network).where("predicted = label").count()
    assert right >= 36


def test_lines_of_rows_that_share_a_doc_id(spark):
    """A line that occurs once stays, whatever another text of the same doc_id has in its place."""
    common = "this line stands in several of the texts"
    rows = [(1, common), (2, f"only here, in the first text of two\n{common}"), (2, f"{common}\nonly here, in the second text of two"), (3, common)]
    docs = documents(spark, [(i, t, "en") for i, t in rows])
    found = sorted((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert found == [(1, common), (2, "only here, in the first text of two"), (2, "only here, in the second text of two"), (3, "")]


def test_texts_without_a_letter_have_no_language(spark):
    docs = documents(spark, [(k, prose(k, 30), "en") for k in range(9)] + [(9, "٣٤٥ 12", "en"), (10, "½ ²", "en"), (11, "é", "en")])
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.trained_on(docs)).collect()}
    assert found[9] == found[10] == "und" and found[0] == found[11] == "en"


def test_copies_and_repeated_rows_stay_once(spark):
    rows = [(1, prose(1, 40), "en"), (1, prose(1, 40), "en"), (2, prose(1, 40), "en"), (3, prose(3, 40), "en"), (None, prose(4, 40), "en"), (None, prose(4, 40), "en")]
    kept = corpus_pipeline.one_of_each_class(spark, documents(spark, rows), "").collect()
    assert sorted(map(str, (r.doc_id for r in kept))) == ["1", "3", "None"]


def test_steps_of_a_job_leave_no_shuffle_files():
    """In a session of its own, whose scratch folder tells what is left."""
    script = """
import os, sys
from pyspark.sql import SparkSession
from reelwork.llm.components import components
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "3").config("spark.local.dir", sys.argv[1]).getOrCreate()
found = components(spark.createDataFrame([(k, k + 1) for k in range(40)], "a long, b long"))
print("left", sum(name.startswith("shuffle_") for _, _, names in os.walk(sys.argv[1]) for name in names))
print("classes", found.select("class_id").distinct().collect(), found.count(), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None))
"""
    env = {k: v for k, v in os.environ.items() if k != "SPARK_LOCAL_DIRS"}
    run = subprocess.run([sys.executable, "-c", script, tempfile.mkdtemp(prefix="reelwork-test-", dir="/tmp")], env=env, cwd=os.path.dirname(corpus_pipeline.__file__), capture_output=True, text=True, timeout=300)
    assert "left 0\nclasses [Row(class_id=0)] 41 None" in run.stdout, run.stderr[-2000:]

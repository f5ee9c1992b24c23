"""Operators that learn: held-out accuracy, planted passages, and defined results for odd rows."""

from __future__ import annotations

import pytest

from ledgerline.llm import decontamination, language, queries, toxicity
from ledgerline.llm.text import read_corpus

from .rows import  prose


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def labels(spark, sf01):
    return {r.doc_id: r for r in read_corpus(spark, sf01, "labels").collect()}


def test_quality_is_learned(spark, sf01, labels):
    held = [r for r in queries.quality_scores(spark, sf01).collect() if r.held_out and r.doc_id in labels]
    right = [r.predicted == labels[r.doc_id].quality for r in held]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)


def test_language_is_learned(spark, sf01):
    lang = {r.doc_id: r.lang for r in read_corpus(spark, sf01).collect()}
    held = [r for r in queries.languages(spark, sf01).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.98 * len(held)


def test_language_samples_are_bounded_and_repeatable(spark):
    rows = [("en", prose(i, 30)) for i in range(300)] + [("en", prose(1, 30))] * 50 + [("de", prose(9, 3000)), ("de", prose(8, 2000))]
    docs = spark.createDataFrame(rows + [(None, "x"), ("fr", None), ("fr", "")], "lang string, text string")
    found = sorted(language.sample_texts(docs, 20, 5000).collect())
    assert found == sorted(language.sample_texts(docs.repartition(7), 20, 5000).collect())
    english = [r.text for r in found if r.lang == "en"]
    assert len(set(english)) == len(english) == 20
    assert [r.text for r in found if r.lang != "en"] == [prose(8, 2000)]


def test_rules_part_good_from_bad(spark, sf01, labels):
    found = [r for r in queries.quality_verdicts(spark, sf01).collect() if r.doc_id in labels and not r.base_failed]
    good = [r.kept for r in found if labels[r.doc_id].quality == 1]
    bad = [r.kept for r in found if labels[r.doc_id].quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_toxicity_is_learned_from_some_positives(spark):
    insults = ["gromple", "vexnak", "durblit"]  # made-up words stand for insults
    rows = [(i, prose(i, 120) + (f"\n{insults[i % 3]} {insults[i % 2]} the" if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    confirmed = spark.createDataFrame([(i, 1) for i in range(0, 300, 5)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, confirmed, prior=0.2)).collect()
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in scored)


def test_benchmark_passages_are_found(spark):
    items = [(i, prose(1000 + i, 40)) for i in range(30)]
    clean = [(i, prose(i, 400)) for i in range(200)]
    copied = [(300 + i, prose(i, 90) + " " + items[i][1] + " " + prose(600 + i, 150)) for i in range(10)]
    changed = [(400 + i, prose(i, 50) + " " + " ".join(w if k % 7 else "other" for k, w in enumerate(items[i][1].split())) + " " + prose(700 + i, 90))
               for i in range(10)]
    partial = [(500 + i, prose(i, 50) + " " + " ".join(items[i][1].split()[:9]) + " " + prose(800 + i, 90)) for i in range(10)]
    docs = spark.createDataFrame(clean + copied + changed + partial, "doc_id long, text string")
    bench = spark.createDataFrame(items + [(77, None), (78, ""), (None, "lost item")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(base + i, i) for base in (300, 400) for i in range(10)}
    assert decontamination.drop_leaking_documents(docs, bench).count() == 210


def test_passage_in_many_documents_is_found_in_each(spark):
    items = [(i, prose(1000 + i, 40)) for i in range(5)]
    rows = [(i, prose(i, 90) + (" " + items[0][1] if i % 4 == 0 else "") + " " + prose(600 + i, 90)) for i in range(400)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, 0) for i in range(0, 400, 4)]


def test_common_words_are_no_leak(spark, sf01):
    """Items of few words are never reported, and longer ones in common words only where they stand."""
    items = [(1, "The"), (2, "the of and to in is"), (3, "the of and to in is the of to and"), (4, prose(1003, 40))]
    texts = [prose(i, 400) for i in range(150)] + [prose(4, 40) + " " + items[2][1] + " " + prose(5, 40), "the", items[1][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(150, 3)}
    assert decontamination.find_leaks(read_corpus(spark, sf01), bench.where("item_id < 3")).count() == 0


def test_paraphrases_without_common_runs_are_found(spark):
    """Every fifth word differs, so only the latent search can find the passages."""
    items = [(i, prose(1000 + i, 40)) for i in range(60)]
    reworded = [" ".join("other" if k % 5 == 2 else w for k, w in enumerate(t.split())) for _, t in items]
    docs = [(i, prose(i, 90) + " " + t + " " + prose(600 + i, 90)) for i, t in enumerate(reworded)] + [(100 + i, prose(i, 300)) for i in range(100)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert found <= {(i, i) for i in range(60)} and len(found) >= 54


def least_edits(item: list[str], text: list[str]) -> int:
    """The least number of edits between an item and a passage of a text, by the whole table of distances."""
    row, best = list(range(len(item) + 1)), len(item)
    for word in text:
        new = [0]
        for k, wanted in enumerate(item, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (word != wanted)))
        row, best = new, min(best, new[-1])
    return best


def test_leaks_are_those_of_few_edits(spark, tmp_path):
    """Made-up items of 8 to 200 words, edited at random places, against a count over all pairs."""
    import random

    r = random.Random(4)
    items = [(i, " ".join(prose(2000 + i, n).split())) for i, n in enumerate([7, 8, 9, 10, 14, 15, 20, 25, 53, 54, 70, 200])]
    docs = [(0, None), (1, ""), (2, "\u2014".join(items[6][1].upper().split())), (3, items[0][1])]
    for i, text in items[1:]:
        for extra in (-1, 0, 1):
            words = text.split()
            for k in r.sample(range(len(words)), len(words) // 5 + extra):
                words[k] = r.choice(["", "other", words[k] + " more"])
            docs.append((len(docs), f"{prose(i, r.randrange(150))} {' '.join(words)}, {prose(50 + i, 90)}"))
    for name, rows in (("documents", docs), ("benchmark", items)):
        spark.createDataFrame(rows, f"{'doc_id' if name == 'documents' else 'item_id'} long, text string").write.parquet(f"{tmp_path}/{name}.parquet")
    expected = set()
    for d, text in docs:
        words = (text or "").lower().replace("\u2014", " ").replace(",", " ").split()
        for i, item in items[1:]:
            edits = least_edits(item.split(), words)
            if 5 * edits <= len(item.split()):
                expected.add((d, i, edits))
    found = queries.leaked_benchmark_items(spark, str(tmp_path), out=f"{tmp_path}/clean")
    assert found.columns == ["doc_id", "item_id", "edits"]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 22
    clean = {r.doc_id for r in spark.read.parquet(f"{tmp_path}/clean").collect()}
    assert clean == {d for d, _ in docs} - {d for d, _, _ in expected}

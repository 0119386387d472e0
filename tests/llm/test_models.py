"""Toxicity and quality models on held-out documents, their statistics against plain versions."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from shelfmart.llm import quality_rules, toxicity
from shelfmart.llm.boosted_trees import fit_trees
from shelfmart.llm.common import labelled_sample
from shelfmart.llm.linear import out_of_fold
from tests.llm.conftest import make_documents

CATEGORIES = ["quality", "toxic"]


def labelled(spark, n=1200):
    """Documents made up for the tests: invented insults make one toxic, endless repetition makes one bad."""
    rng = random.Random(11)
    plain, insults = [f"word{i}" for i in range(300)], ["grubnose", "snotwig", "mudbrain"]
    texts, marks = [], []
    for i in range(n):
        toxic, bad = rng.random() < 0.25, rng.random() < 0.3
        words = rng.choices(plain, k=rng.randint(30, 90))
        if toxic:
            for w in rng.choices(insults, k=3):
                words[rng.randrange(len(words))] = w
        if bad:
            words = [w + "#" * rng.randint(1, 3) for w in words]
        texts.append(" ".join(words))
        marks.append((i, int(not bad), int(toxic)))
    return make_documents(spark, texts), spark.createDataFrame(marks, "doc_id long, quality int, toxic int"), marks


def test_toxic_documents_are_found_among_unseen_ones(spark):
    docs, labels, marks = labelled(spark)
    chain = toxicity.train_chain(docs, labels.filter("doc_id % 2 = 0"), CATEGORIES)
    got = {r["doc_id"]: r for r in toxicity.score_documents(docs, chain).collect()}
    unseen = [(i, t) for i, _, t in marks if i % 2]
    assert np.mean([got[i]["toxic"] == bool(t) for i, t in unseen]) > 0.97
    assert all(0 <= r["p_toxic"] <= 1 and 0 <= r["p_quality"] <= 1 for r in got.values())
    clean = toxicity.keep_clean(docs, chain, "toxic")
    assert clean.schema == docs.schema
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted(i for i, r in got.items() if not r["toxic"])


def test_later_models_see_earlier_categories(spark):
    docs, labels, _ = labelled(spark, 300)
    chain = toxicity.train_chain(docs, labels, CATEGORIES)
    assert [len(w) for w in chain.weights] == [len(chain.places) + 1, len(chain.places) + 2]


def test_chosen_features_dont_depend_on_the_tasks(spark, monkeypatch):
    docs, labels, _ = labelled(spark, 400)
    rarely_toxic = labels.filter("toxic = 0 OR doc_id % 8 = 0")
    monkeypatch.setattr(toxicity, "FEATURES", 40)
    chosen = []
    for tasks in (1, 20):
        monkeypatch.setattr(toxicity, "staged", lambda df, name, n=tasks: df.repartition(n, df.columns[0]).cache())
        chosen.append(toxicity.train_chain(docs, rarely_toxic, CATEGORIES).places)
    assert chosen[0] == chosen[1]


def test_toxicity_of_odd_tables(spark, odd, empty):
    _, labels, _ = labelled(spark, 100)
    for docs in (odd, odd.unionByName(odd), empty):
        chain = toxicity.train_chain(docs, labels, CATEGORIES)
        assert toxicity.score_documents(docs, chain).count() == docs.count()
    unlabelled = toxicity.train_chain(odd, labels.limit(0), CATEGORIES)
    assert toxicity.keep_clean(odd, unlabelled, "toxic").count() == odd.count()
    missing = labels.select("doc_id", "quality", F.lit(None).cast("int").alias("toxic"))
    assert toxicity.keep_clean(odd, toxicity.train_chain(odd, missing, CATEGORIES), "toxic").count() == odd.count()


def test_repeated_ids_count_once_in_the_sample(spark):
    docs, labels, _ = labelled(spark, 120)
    again = docs.unionByName(docs).unionByName(docs), labels.unionByName(labels.withColumn("toxic", 1 - F.col("toxic")))
    rows = labelled_sample(*again, CATEGORIES, 100).collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == 100 and {r["toxic"] for r in rows} == {0}


def test_out_of_fold_predictions_dont_see_their_row():
    x, y = np.eye(40), np.arange(40) % 2.0
    assert np.ptp(out_of_fold(x, y, np.arange(40) // 10)) < 0.01  # each row has a feature of its own


def plain_counts(text):
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, again = {}, set()
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    for places in seen.values():
        if len(places) > 1:
            again.update(p + k for p in places for k in range(8))
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)]


def test_statistics_are_those_of_a_plain_count(odd):
    rng = random.Random(4)
    texts = [r["text"] or "" for r in odd.collect()]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "\n", "#", "\x0b", "\x85", "a b c a b\n"], k=rng.randint(1, 120))) for _ in range(300)]
    for text in texts:
        assert quality_rules.statistics(text)[0] == plain_counts(text)


def test_bad_documents_are_found_among_unseen_ones(spark, odd, empty):
    docs, labels, marks = labelled(spark)
    rules = quality_rules.train_rules(docs, labels.filter("doc_id % 2 = 0"))
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs, rules).collect()}
    assert np.mean([got[i]["kept"] == bool(q) for i, q, _ in marks if i % 2]) > 0.97
    for model in (rules, None):
        rows = quality_rules.apply_rules(odd.unionByName(odd), model).collect()
        assert len(rows) == 2 * odd.count() and not any(r["kept"] for r in rows if r["base_failed"])
        assert all(r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]) for r in rows)
        assert quality_rules.apply_rules(empty, model).count() == 0
    assert quality_rules.train_rules(empty, labels) is None


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (np.sin(6 * x[:, 0]) + x[:, 1] * (x[:, 1] < 0.8) + rng.normal(0, 0.1, 3000) > 0.6).astype(float)
    free, held = (fit_trees(x[:2000], y[:2000], np.array([0, d, 0])) for d in (0, 1))
    assert np.mean((free.score(x[2000:]) > 0) == (y[2000:] > 0)) > 0.93
    steps = np.repeat(x[2000:2200], 50, axis=0)
    steps[:, 1] = np.tile(np.linspace(0, 1, 50), 200)
    rises = [np.diff(m.score(steps).reshape(200, 50), axis=1).min() for m in (free, held)]
    assert rises[0] < -0.1 and rises[1] > -1e-9


def test_labels_of_other_documents_take_no_place_in_the_sample(spark):
    docs = make_documents(spark, [f"text {i}" for i in range(300)])
    labels = spark.range(50_000).selectExpr("id AS doc_id", "1 AS toxic")
    found = labelled_sample(docs, labels, ["toxic"], 1000)
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(300))
    assert labelled_sample(docs, labels, ["toxic"], 100).count() == 100

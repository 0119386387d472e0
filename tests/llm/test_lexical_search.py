"""Rankings against a plain loop over all items and documents."""

import math
import random
import re
from collections import Counter

import pytest

from shelfmart.llm import lexical_search
from tests.llm.conftest import make_documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    bags = [(i, Counter(split(t))) for i, t in docs if split(t)]
    total, held = sum(sum(b.values()) for _, b in bags), Counter(t for _, b in bags for t in b)
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) for t in set(split(text))}
        found = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            score = sum(w * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, w in weights.items() if t in bag)
            if score and i is not None:
                found.append((-score, i))
        yield from ((item, n, i, -s) for n, (s, i) in enumerate(sorted(found)[:k], 1))


def ranked(spark, texts, items, k=10):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in items], "item_id long, text string, term string, item long")
    rows = lexical_search.rank_documents(make_documents(spark, texts).repartition(5), table, k).collect()
    return sorted(map(tuple, rows))


def test_odd_texts_and_ties(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "naïve", "x1", "中文", "tail", "rare", "Straße"]
    # Made-up texts: many equal bags in other orders, and ties between classes of several documents.
    texts = odd_texts() + [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(600)] + ["beta alpha"] * 200
    items = [(1, "alpha beta, ALPHA"), (2, "rare!"), (3, None), (4, "nowhere"), (5, "中文 straße x1 gamma tail"), (6, "É é")]
    assert ranked(spark, texts, items) == sorted(plain_ranking(enumerate(texts), items, 10))


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 3)
    monkeypatch.setattr(lexical_search, "SCORES", 8)
    monkeypatch.setattr(lexical_search, "MATCHES", 5)
    texts = ["a b c", "b c", "c c c", "d", "a d", None, "b c"]
    items = [(i, t) for i, t in enumerate(["a b", "c d", "b", "d a", "c"])]
    assert ranked(spark, texts, items, 3) == sorted(plain_ranking(enumerate(texts), items, 3))


@pytest.mark.parametrize("texts, items", [([], [(1, "a")]), (["a"], []), ([None, "", "!"], [(1, "a")])])
def test_nothing_to_find(spark, texts, items):
    assert ranked(spark, texts, items) == []


def test_repeated_items_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "b c c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "a"), (7, "c"), (None, "b")], "item_id long, text string")
    rows = lexical_search.rank_documents(docs, items).collect()
    found = {(r["item_id"], r["rank"]): r["doc_id"] for r in rows}
    assert found == {(7, 1): 2, (7, 2): 1, (7, 3): 1, (None, 1): 1, (None, 2): 1, (None, 3): 2}

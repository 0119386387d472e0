"""Ranked lexical search that scores documents of equal content once.

A search reads only the terms of its items, so each document is reduced to its bag: how
often it has each of those terms, and a length factor. Documents with equal bags are one
class, whatever else their texts say. A class is scored once for every item, and the best
classes are expanded to their documents in ascending order of ids.

All figures are whole numbers: a term's weight is 1000 times the logarithm of its rarity,
and a document's length factor m is 10 for an empty text and 100 for one of average length.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.common import staged

#: Terms are runs of digits, letters and everything beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: Distinct terms of items that one pass over the documents looks for.
TERMS_AT_ONCE = 200_000
#: Scores held at once, and (class, term, item) matches added up at once.
SCORES, MATCHES = 500_000, 2_000_000
#: Parts in which a class's documents are ranked first.
SLICES = 64


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms of the whole text) and bag: pairs of a term's place in ``vocabulary``
    and its count, as 32-bit integers by place. Null if the text has none of them."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches):
        known = shared.value
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column("text").to_pylist():
                found = terms(text)
                sizes.append(len(found))
                counts = Counter(found)
                held = sorted((known[t], counts[t]) for t in counts.keys() & known.keys())
                bags.append(np.array(held, "<u4").tobytes() if held else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                                             ["doc_id", "n", "bag"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n long, bag binary")


def _frequencies(bags: DataFrame, terms_known: int) -> np.ndarray:
    """Number of documents that have each term of the vocabulary."""
    def count(batches):
        total = np.zeros(terms_known, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(b for b in batch.column("bag").to_pylist()), "<u4")[::2]
            total += np.bincount(held, minlength=terms_known)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["term", "documents"])

    found = np.zeros(terms_known, np.int64)
    counted = bags.filter("bag is not null").select("bag").mapInArrow(count, "term long, documents long")
    for term, documents in counted.groupBy("term").agg(F.sum("documents")).collect():  # a row for each term of the items
        found[term] = documents
    return found


class ItemIndex:
    """Items by term, to add up the scores of many classes for all items at once."""

    def __init__(self, item_terms: list[list[int]], weights: np.ndarray):
        self.items = len(item_terms)
        term = np.array([t for ts in item_terms for t in ts], np.int64)
        item = np.repeat(np.arange(self.items), [len(ts) for ts in item_terms])
        self.item = item[np.argsort(term, kind="stable")]
        self.count = np.bincount(term, minlength=len(weights))
        self.first = np.cumsum(self.count) - self.count
        self.weights = weights

    def scores(self, bags: list[bytes], m: np.ndarray) -> np.ndarray:
        """Score of every item (row) and class (column). Sums stay below 2 ** 53, so doubles hold them exactly."""
        sizes = np.array([len(b) // 8 for b in bags])
        term, tf = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64).T
        place = np.repeat(np.arange(len(bags)), sizes)
        value = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[place]))
        total = np.zeros(self.items * len(bags))
        matches = self.count[term]
        upto = np.cumsum(matches)
        cuts = [0, *np.searchsorted(upto, np.arange(MATCHES, upto[-1], MATCHES)).tolist(), len(term)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            each = matches[a:b]
            within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            item = self.item[np.repeat(self.first[term[a:b]], each) + within]
            total += np.bincount(item * len(bags) + np.repeat(place[a:b], each), np.repeat(value[a:b], each), len(total))
        return total.reshape(self.items, len(bags)).astype(np.int64)


def _best_classes(classes: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """item (its place), score, key and first of the ``k`` best classes of each task for each item."""
    shared = classes.sparkSession.sparkContext.broadcast(index)

    def score(batches):
        index, kept = shared.value, np.empty((4, 0), np.int64)  # item, score, key and first id
        floor = np.ones(index.items, np.int64)  # what a class must score to be among an item's best
        for batch in batches:
            step = max(1, SCORES // index.items)
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                key, first, m = (part.column(c).to_numpy() for c in ("key", "first", "m"))
                found = index.scores(part.column("bag").to_pylist(), m)
                item, place = np.nonzero(found >= floor[:, None])
                kept = np.concatenate([kept, [item, found[item, place], key[place], first[place]]], axis=1)
                kept = kept[:, np.lexsort((kept[3], -kept[1], kept[0]))]
                rank = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
                kept = kept[:, rank < k]
                last = kept[:, rank[rank < k] == k - 1]
                floor[last[0]] = last[1]
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in kept], ["item", "score", "key", "first"])

    return classes.select("bag", "m", "key", "first").mapInArrow(score, "item long, score long, key long, first long")


def _ranked(df: DataFrame, keys: list[str], order: list, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", place).filter(F.col("rank") <= k)


def _search(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """doc_id, score, rank and place in ``items`` (id, terms) of the best documents of each item."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, ts in items for t in ts}))}
    bags = staged(_bags(docs, vocabulary), "bags")
    n_docs, n_terms = bags.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    rarity = (2 * n_docs + 2) / (2 * _frequencies(bags, len(vocabulary)) + 1)
    weights = np.array([math.floor(1000 * math.log(x)) for x in rarity], np.int64)
    m = F.expr(f"cast(10 + 90 * cast(n as decimal(38, 0)) * {n_docs} div {n_terms} as long)")
    rows = bags.filter("bag is not null and doc_id is not null").select("doc_id", "bag", m.alias("m")).withColumn(
        "key", F.xxhash64("m", "bag"))
    # Equal hashes aren't enough: bags and factors are compared too.
    classes = rows.groupBy("key", "m", "bag").agg(F.min("doc_id").alias("first"))
    index = ItemIndex([[vocabulary[t] for t in ts] for _, ts in items], weights)
    best = staged(_ranked(_best_classes(classes, index, k), ["item"], [F.desc("score"), "first"], k).drop("rank"), "best-classes")
    # The first k documents of a class are all that a ranking can need. They are found in slices, as a class may be large.
    named = rows.join(best.select("key", F.col("first").alias("doc_id")).distinct(), ["key", "doc_id"]).select(
        "key", "m", "bag", F.col("doc_id").alias("first")).distinct()
    members = rows.join(named, ["key", "m", "bag"]).select("key", "first", "doc_id", F.pmod(
        F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
    members = _ranked(_ranked(members, ["key", "first", "slice"], ["doc_id"], k), ["key", "first"], ["doc_id"], k)
    return _ranked(best.join(members.select("key", "first", "doc_id"), ["key", "first"]), ["item"],
                   [F.desc("score"), "doc_id"], k).select("item", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` documents that match each item best.

    ``docs`` has doc_id and text, ``items`` item_id and text. Only scores above 0 count; equal
    ones rank by ascending doc_id. A null text has no terms. Documents without an id add to
    the statistics but are never returned; rows that repeat an id rank each for itself. Rows
    of one item_id are one item with the terms of all, rows without one as well.
    """
    spark = docs.sparkSession

    def split(batches):
        for batch in batches:
            found = [sorted(set(terms(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.binary()))], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    split_items = items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, terms array<binary>")
    asked = staged(split_items.select("item_id", F.explode("terms").alias("term")).distinct(), "item-terms")
    passes = 1 + asked.count() // TERMS_AT_ONCE
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for i in range(passes):
        chosen = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).groupBy("item_id").agg(F.collect_list("term"))
        block = [(item, [bytes(t) for t in ts]) for item, ts in chosen.collect()]  # about TERMS_AT_ONCE terms
        if block:
            names = spark.createDataFrame([(p, item) for p, (item, _) in enumerate(block)], f"item long, item_id {kind}")
            found = found.unionByName(_search(docs, block, k).join(names, "item").drop("item"))
    return found

"""Toxicity by a chain of linear classifiers over words and word beginnings.

The first category's model sees the text's features; each later one also sees the
probabilities of the categories before it. For training these come from models that
were fitted without the row's fold, so they are as uncertain as on new texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.common import labelled_sample, staged, texts
from shelfmart.llm.linear import best_threshold, fit_logistic, out_of_fold, predict

#: Most labelled documents that the models are fitted to.
SAMPLE = 20_000
#: Features kept for each category.
FEATURES = 300
FOLDS = 4
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>"


def features(text: str) -> set[str]:
    """The distinct words of a text in lower case, and their first 4 and 5 letters."""
    words = {w.strip(PUNCTUATION) for w in set(text.lower().split())}
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


@dataclass
class Chain:
    categories: list[str]
    places: dict[str, int]
    weights: list[np.ndarray]
    thresholds: list[float]

    def matrix(self, values: list[str]) -> np.ndarray:
        x = np.zeros((len(values), len(self.places)), np.float32)
        for i, text in enumerate(values):
            for f in features(text) & self.places.keys():
                x[i, self.places[f]] = 1
        return x

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        for weights in self.weights:
            x = np.column_stack([x, predict(x, weights)])
        return x[:, len(self.places):]


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> Chain:
    """A chain for the 0/1 columns ``categories`` of ``labels``, in that order.

    It is fitted to at most ``sample`` labelled documents, chosen by a hash of their ids;
    a null label leaves its document out. Without labelled documents, or for a category
    without both values, every probability is that of the sample.
    """
    rows = staged(labelled_sample(docs, labels, categories, sample).select(
        "doc_id", "text", *[F.col(c).cast("int").alias(c) for c in categories]), "labelled")

    def count(batches):
        totals = [Counter() for _ in range(len(categories) + 1)]
        for batch in batches:
            marks = [batch.column(c).to_pylist() for c in categories]
            for text, *flags in zip(batch.column("text").to_pylist(), *marks):
                found = features(text)
                totals[0].update(found)
                for total, flag in zip(totals[1:], flags):
                    if flag:
                        total.update(found)
        names = list(totals[0])
        for i in range(0, len(names), 50_000):
            part = names[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([t[n] for n in part], pa.int64()) for t in totals)],
                                             ["feature", "documents", *categories])

    shape = ", ".join(["feature string", "documents long", *(f"`{c}` long" for c in categories)])
    totals = rows.agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in categories]).first()
    # A feature that never comes with a category can't speak for one. Only the totals of all tasks tell.
    speaks = reduce(or_, [F.col(c) > 0 for c in categories])
    counts = staged(rows.mapInArrow(count, shape).groupBy("feature").agg(
        *[F.sum(c).alias(c) for c in ["documents", *categories]]).filter(speaks), "feature-counts")
    chosen: set[str] = set()
    for c in categories:
        if 0 < totals[c] < totals["n"]:
            rate = totals[c] / totals["n"]
            lift = (F.col(c) - rate * F.col("documents")) / F.sqrt(F.col("documents") * rate * (1 - rate))
            top = counts.filter(F.col(c) >= 3).orderBy(lift.desc(), "feature").limit(FEATURES)
            chosen.update(r["feature"] for r in top.collect())
    chain = Chain(categories, {f: i for i, f in enumerate(sorted(chosen))}, [], [])

    def vectors(batches):
        for batch in batches:
            x = chain.matrix(batch.column("text").to_pylist()).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([np.packbits(r).tobytes() for r in x], pa.binary()),
                                              *(batch.column(c) for c in categories)], ["doc_id", "x", *categories])

    kind = rows.schema["doc_id"].dataType.simpleString()
    # At most ``sample`` rows of a bit for each feature.
    found = rows.mapInArrow(vectors, f"doc_id {kind}, x binary, " + ", ".join(f"`{c}` int" for c in categories)).toPandas()
    found = found.sort_values("doc_id", ignore_index=True)
    n, width = len(found), len(chain.places)
    bits = np.frombuffer(b"".join(map(bytes, found["x"])), np.uint8).reshape(n, -1) if n and width else np.zeros((n, 0), np.uint8)
    x = np.unpackbits(bits, axis=1)[:, :width].astype(np.float32)
    # Equal texts share a fold, or a copy would give its own answer away.
    folds = np.array([crc32(r.tobytes()) % FOLDS for r in bits]) if width else np.arange(n) % FOLDS
    for c in categories:
        y = found[c].to_numpy(float)
        if 0 < y.sum() < n and len(np.unique(folds)) > 1:
            apart = out_of_fold(x, y, folds)
            weights = fit_logistic(x, y)
        else:
            rate = float(np.clip(y.mean() if n else 0, 1e-6, 1 - 1e-6))
            apart, weights = np.full(n, rate), np.r_[np.zeros(x.shape[1]), np.log(rate / (1 - rate))]
        chain.weights.append(weights)
        chain.thresholds.append(best_threshold(apart, y))
        x = np.column_stack([x, apart])
    return chain


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, a probability p_<category> for each category, and a flag <category> where it
    reaches the category's threshold.

    One row for each input row, repeated ones included; null and empty texts have no features.
    """
    def score(batches):
        for batch in batches:
            values = batch.column("text").to_pylist()
            p = chain.probabilities(chain.matrix(values))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(p[:, i].astype(float)) for i in range(p.shape[1]))],
                                             ["doc_id", *(f"p_{c}" for c in chain.categories)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts(docs).mapInArrow(score, ", ".join([f"doc_id {kind}", *(f"`p_{c}` double" for c in chain.categories)]))
    return scored.withColumns({c: F.col(f"p_{c}") >= t for c, t in zip(chain.categories, chain.thresholds)})


def keep_clean(docs: DataFrame, chain: Chain, category: str) -> DataFrame:
    """The rows of ``docs`` whose text isn't flagged for ``category``, in one pass over them."""
    flag = chain.categories.index(category)

    def keep(batches):
        for batch in batches:
            values = ["" if t is None else t for t in batch.column("text").to_pylist()]
            p = chain.probabilities(chain.matrix(values))[:, flag]
            yield batch.filter(pa.array(p < chain.thresholds[flag]))

    return docs.mapInArrow(keep, docs.schema)

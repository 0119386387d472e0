"""Quality rules: fixed limits on document statistics, then boosted trees over them."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.boosted_trees import Trees, fit_trees
from shelfmart.llm.common import labelled_sample, texts
from shelfmart.llm.linear import best_threshold, sigmoid

SAMPLE = 20_000
FEWEST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and 1 or -1 where a higher value may only speak for or against a text.
FEATURES = {"words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
            "distinct_words": 0, "capitals": 0, "digits": 0, "marks_per_word": 0, "lines_per_word": 0,
            "commonest_word": 0, "links_per_word": 0}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words which the text has twice or more, each once."""
    n = len(words)
    if n <= window:
        return 0
    ids, width = np.fromiter(map({}.setdefault, words, count()), np.int64, n), 1
    while width < window:  # runs of twice the length, as pairs of numbered runs
        if len(np.unique(ids)) == len(ids):
            return 0
        step = min(width, window - width)
        _, ids = np.unique(ids[:-step] * n + ids[step:], return_inverse=True)
        width += step
    again = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((edges.cumsum() > 0).sum())


def statistics(text: str) -> tuple[list[int], list[float]]:
    """COUNTS and FEATURES of a text."""
    words = text.encode().split()
    n, several = len(words), max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    chars = len(text) - sum(map(text.count, SPACES))
    symbols, doubled, repeated = sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)
    seen: dict[bytes, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    found = [n, chars / several, symbols / several, doubled / max(1, len(lines)), repeated / several, len(seen) / several,
             capitals / max(1, chars), sum(map(text.count, "0123456789")) / max(1, chars), sum(map(text.count, "!?…")) / several,
             len(lines) / several, max(seen.values(), default=0) / several, text.count("http") / several]
    return [n, chars, symbols, doubled, repeated], found


def train_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[Trees, float] | None:
    """Trees for the ``quality`` column (1: good) of ``labels``, and the lowest score that is kept.

    They are fitted to at most ``sample`` labelled documents, chosen by a hash of their
    ids, of which a quarter sets the limit. None without both answers.
    """
    rows = labelled_sample(docs, labels, ["quality"], sample).withColumn("quality", F.col("quality").cast("double"))

    def measure(batches):
        for batch in batches:
            x = [statistics(t)[1] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(x, pa.list_(pa.float64()))],
                                             ["doc_id", "quality", "x"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(measure, f"doc_id {kind}, quality double, x array<double>").toPandas().sort_values("doc_id")
    y = found["quality"].to_numpy(float)
    if len(found) < 8 or not 0 < y.sum() < len(y):
        return None
    x, held = np.array(found["x"].tolist()), np.arange(len(y)) % 4 == 0
    direction = np.array(list(FEATURES.values()))
    trial = fit_trees(x[~held], y[~held], direction)
    limit = best_threshold(sigmoid(-trial.score(x[held])), 1 - y[held])
    return fit_trees(x, y, direction), 1 - limit


def apply_rules(docs: DataFrame, model: tuple[Trees, float] | None) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Returns doc_id, COUNTS, base_failed (too few words, or too many of them in repeated
    windows), kept (not base_failed, and good enough for the model) and quality (the trees'
    probability that the text is good, null without a model). One row for each input row;
    a null or empty text fails.
    """
    def measure(batches):
        for batch in batches:
            found = [statistics(t) for t in batch.column("text").to_pylist()]
            counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
            good = sigmoid(model[0].score(np.array([x for _, x in found]).reshape(-1, len(FEATURES)))) if model else [None] * len(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T), pa.array(good, pa.float64())],
                                             ["doc_id", *COUNTS, "quality"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts(docs).mapInArrow(measure, ", ".join([f"doc_id {kind}", *(f"{c} long" for c in COUNTS), "quality double"]))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    good = F.col("quality") > model[1] if model else F.lit(True)
    return rows.withColumn("base_failed", failed).select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & good).alias("kept"), "quality")

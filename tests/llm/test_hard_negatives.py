"""Mined negatives against scores of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shelfmart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, v string, length string"


def plain_negatives(rows, every, positives=5, negatives=3):
    best = {}
    for i, e, label in rows:
        if i is not None and label is not None and e is not None and all(x is not None and math.isfinite(x) for x in e):
            v = [math.floor(256 * float(np.float32(x))) for x in e]
            best[i] = min(best.get(i, (label, v)), (label, v))
    score = {(a, b): sum(x * y for x, y in zip(best[a][1], best[b][1])) for a in best if a % every == 0 for b in best}
    for a in (a for a in best if a % every == 0):
        near = sorted((b for b in best if b != a), key=lambda b: (-score[a, b], b))
        for p in [b for b in near if best[b][0] == best[a][0]][:positives]:
            top = score[a, p]
            fit = [b for b in near if best[b][0] != best[a][0] and 50 * top <= 100 * score[a, b] <= 95 * top]
            yield from ((a, p, n, b, top, score[a, b]) for n, b in enumerate(fit[:negatives], 1))


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, hard_negatives.mine_negatives(table, F.col("vec_id") % every == 0).collect()))


def made_rows(n, dims=8):
    """Vectors made up for the tests: a few directions with noise, of very different lengths, and copies of some."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, dims))
    rows = [(i, ((centres[i % 4] + rng.normal(size=dims) * 0.4) * rng.choice([0.01, 0.3, 1, 5])).tolist(), int(rng.integers(3)))
            for i in range(n)]
    return rows + [(n + i, rows[7 * i][1], rows[7 * i][2]) for i in range(n // 10)]


def test_small_buckets_and_several_passes(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "COMPONENTS", 160)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "KNOWN", 30)
    rows = made_rows(600)
    want = sorted(plain_negatives(rows, 10))
    assert len(want) > 100 and mined(spark, rows, 10) == want


def test_odd_rows(spark):
    rng = random.Random(1)
    odd = [(0, [0.0, 0.0], 1), (None, [1.0, 1.0], 1), (1, None, 1), (2, [1.0, None], 1), (3, [1.0, float("nan")], 0),
           (4, [float("inf"), 1.0], 0), (5, [1.0, 1.0], None), (6, [1.0], 1), (6, [1.0], 1), (6, [0.5, 1.0], 1), (7, [], 0), (8, [-1.0, -1.0], 1)]
    rows = odd + [(i, [rng.choice([0.25, 0.5, 1.0]), rng.choice([-0.5, 0.5, 1.0])], i % 2) for i in range(10, 60)]
    assert mined(spark, rows, 2) == sorted(plain_negatives(rows, 2))


def test_nothing_to_mine(spark):
    assert mined(spark, [], 2) == []
    assert mined(spark, [(1, [1.0], 1), (3, [1.0], 2)], 2) == []
    assert mined(spark, [(2, [1.0], 1), (4, [], 1)], 2) == []


def test_feasible_ranges_prune_and_lose_nothing(spark):
    rows = made_rows(2000)
    table = hard_negatives.whole_vectors(spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA), 256)
    [batch] = table.toArrow().combine_chunks().to_batches()
    bucket, anchors = hard_negatives.Bucket(batch.slice(0, 500)), hard_negatives.Anchors(batch.slice(0, 50))
    tried = 0
    for a in range(50):
        score = bucket.v @ anchors.v[a]
        least = np.sort(score)[-5]
        found = bucket.candidates(anchors.focus[a].tolist(), anchors.toward[a], anchors.length[a], least)
        assert set(np.flatnonzero(score >= least)) <= set(found)
        tried += len(found)
    assert tried < 0.5 * 50 * 500

"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

A score is an inner product. Rows are dealt into buckets of like length. A score that is
worth finding then tells how small the angle between an anchor and a row of a bucket must
be, and so in which range each coordinate of the row's direction must lie. Every bucket
keeps its coordinates sorted: the ranges of an anchor's strongest coordinates are cut out
and intersected, and only the rows left are scored, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.common import staged

#: Anchors searched for in one pass over the rows, and rows that give a first idea of good scores.
ANCHORS, KNOWN = 20_000, 1_000
#: Vector components in a bucket, and coordinates whose ranges are intersected.
COMPONENTS, FOCUS = 500_000, 4
#: Angles are widened by this, far more than doubles err.
SLACK = 1e-6


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, v and length of the rows that can take part, longest first.

    A component becomes floor(scale * x). Left out are rows without id, label or vector and
    those with a null or non-finite component. A repeated id counts once, with its smallest
    label and vector; a vector shorter than others has zeros at its end.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken)
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    found = usable.groupBy("vec_id").agg(F.min(F.struct("label", v.alias("v"))).alias("row")).select("vec_id", "row.label", "row.v")
    longest = usable.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    found = found.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("v"))))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    found = found.withColumn("length", length)
    return found.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")


def as_matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(rows, len(flat) // max(1, rows))


class Bucket:
    """Rows of like length. Doubles hold scores below 2 ** 53 exactly."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids, self.labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
        self.v = as_matrix(batch.column("v"), batch.num_rows)
        length = batch.column("length").to_numpy()
        self.longest = length.max()
        self.directions = (self.v / np.where(length > 0, length, 1)[:, None]).T.copy()
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def coordinate(self, f: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows by ascending coordinate ``f``, and its values."""
        if f not in self.sorted:
            order = np.argsort(self.directions[f])
            self.sorted[f] = order, self.directions[f][order]
        return self.sorted[f]

    def candidates(self, focus: list[int], toward: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows that may score ``least`` or more with an anchor of this ``length``, whose direction
        lies at the angles ``toward`` to the axes ``focus``."""
        if least <= 0:
            return slice(None)
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + SLACK:
            return np.empty(0, np.int64)
        angle = np.arccos(min(cosine, 1.0)) + SLACK
        low = np.cos(np.minimum(toward + angle, np.pi)) - SLACK
        high = np.cos(np.maximum(toward - angle, 0)) + SLACK
        cuts = [self.coordinate(f)[1].searchsorted([a, b]) for f, a, b in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda i: cuts[i][1] - cuts[i][0])
        found = self.coordinate(focus[best])[0][slice(*cuts[best])]
        for i, f in enumerate(focus):
            if i != best:
                held = self.directions[f][found]
                found = found[(held >= low[i]) & (held <= high[i])]
        return found


class Anchors:
    """Anchors and the bands of scores that each looks for: ``low`` to ``high``, by band."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids, self.labels, self.length = (batch.column(c).to_numpy() for c in ("vec_id", "label", "length"))
        self.v = as_matrix(batch.column("v"), batch.num_rows)
        direction = self.v / np.where(self.length > 0, self.length, 1)[:, None]
        self.focus = np.argsort(-np.abs(direction), axis=1)[:, :FOCUS]
        self.toward = np.arccos(np.clip(np.take_along_axis(direction, self.focus, axis=1), -1, 1))

    def look_for(self, anchor: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Anchors:
        """Each band belongs to the anchor at a place, in ascending order of places."""
        self.anchor, self.name, self.low, self.high = anchor, name, low, high
        return self


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -score))[:k]
    return score[order], ids[order]


def search(wanted: Anchors, same: bool, k: int, batches):
    """The ``k`` best rows of each band: of the anchor's own label or of the others, without the anchor."""
    bands = np.searchsorted(wanted.anchor, np.arange(len(wanted.ids) + 1))
    low, high = wanted.low.tolist(), wanted.high.tolist()
    kept = [(np.empty(0), np.empty(0, np.int64))] * len(low)
    for batch in batches:
        step = max(1, COMPONENTS // max(1, wanted.v.shape[1]))
        for at in range(0, batch.num_rows, step):
            bucket = Bucket(batch.slice(at, step))
            for a in np.unique(wanted.anchor).tolist():
                own = range(bands[a], bands[a + 1])
                least = min(low[b] for b in own)
                found = bucket.candidates(wanted.focus[a].tolist(), wanted.toward[a], wanted.length[a], least)
                ids = bucket.ids[found]
                if not len(ids):
                    continue
                score = bucket.v[found] @ wanted.v[a]
                fit = (score >= least) & ((bucket.labels[found] == wanted.labels[a]) == same) & (ids != wanted.ids[a])
                score, ids = score[fit], ids[fit]
                for b in own:
                    inside = (score >= low[b]) & (score <= high[b])
                    if inside.any():
                        kept[b] = _best(np.concatenate([kept[b][0], score[inside]]), np.concatenate([kept[b][1], ids[inside]]), k)
                        if len(kept[b][0]) == k:
                            low[b] = max(low[b], kept[b][0][-1])
    sizes = [len(ids) for _, ids in kept]
    if sum(sizes):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(wanted.ids[wanted.anchor], sizes)), pa.array(np.repeat(wanted.name, sizes)),
             pa.array(np.concatenate([ids for _, ids in kept])), pa.array(np.concatenate([s for s, _ in kept]).astype(np.int64))],
            ["anchor_id", "band", "found_id", "score"])


def _search_all(rows: DataFrame, wanted: Anchors, same: bool, k: int) -> DataFrame:
    """anchor_id, band, found_id, score and rank of the best of all rows."""
    # Rows known already give a score that the best of all rows reach at least.
    known = rows.limit(KNOWN).toArrow().combine_chunks().to_batches()
    for found in search(wanted, same, k, known):
        table = found.to_pandas().groupby(["anchor_id", "band"])["score"].agg(["size", "min"])
        full = table[table["size"] == k]["min"]
        floor = full.reindex(list(zip(wanted.ids[wanted.anchor], wanted.name))).fillna(-np.inf).to_numpy()
        wanted.low = np.maximum(wanted.low, floor)
    shared = rows.sparkSession.sparkContext.broadcast(wanted)
    found = rows.mapInArrow(lambda batches: search(shared.value, same, k, batches),
                            "anchor_id long, band long, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id, label and embedding. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores; for each, its negatives are the ``negatives``
    best rows of other labels that score between ``least`` and ``most`` percent of it. Equal
    scores go by ascending id. See ``whole_vectors`` for rows that take no part.
    """
    spark = rows.sparkSession
    vectors = staged(whole_vectors(rows, scale), "vectors")
    anchors = vectors.filter(is_anchor)
    passes = 1 + anchors.count() // ANCHORS
    mined = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                      "negative_score long")
    for i in range(passes):
        block = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow().combine_chunks()
        for batch in block.to_batches():  # one batch of about ANCHORS rows, or none
            everything = np.full(batch.num_rows, np.inf)
            wanted = Anchors(batch).look_for(np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), -everything, everything)
            near = staged(_search_all(vectors, wanted, True, positives), "positives")
            held = near.select("anchor_id", "found_id", "score").toPandas()  # a few for each anchor of the block
            held["at"] = held["anchor_id"].map({a: n for n, a in enumerate(wanted.ids.tolist())})
            held = held.sort_values(["at", "found_id"])
            low, high = -(-least * held["score"] // 100), most * held["score"] // 100
            held = held[low <= high]
            if held.empty:
                continue
            wanted.look_for(held["at"].to_numpy(), held["found_id"].to_numpy(), low[held.index].to_numpy(float),
                            high[held.index].to_numpy(float))
            far = _search_all(vectors, wanted, False, negatives)
            score = near.select("anchor_id", F.col("found_id").alias("band"), F.col("score").alias("positive_score"))
            mined = mined.unionByName(far.join(score, ["anchor_id", "band"]).select(
                "anchor_id", F.col("band").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score")))
    return mined

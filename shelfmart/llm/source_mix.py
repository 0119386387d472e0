"""Mixing sources to target weights by pivotal sampling.

A document's expected number of copies is its source's target over its source's size:
whole copies are certain, the fraction is a probability. Documents of a source are
paired; words move at random from one's fraction to the other's until one of them is 0
or 1. The source's expected words never change, and each document keeps its own
expectation. What is left of each group meets in the next level of a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.common import staged

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 5000


def source_targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Shares of the sum of ``sizes`` by weight; what a source can't take is shared again."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * share > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * share
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def settle(size: np.ndarray, part: np.ndarray, seed: int) -> tuple[np.ndarray, int | None]:
    """Fractions after pairing all of a group, and the place of the one still open, if any."""
    draws = np.random.default_rng(seed).random(len(size)).tolist()
    size, part, held = size.tolist(), part.tolist(), None
    for i, draw in enumerate(draws):
        if part[i] in (0.0, 1.0):
            continue
        if held is None:
            held = i
            continue
        up = min((1 - part[held]) * size[held], part[i] * size[i])  # words that can move to the held one, and from it
        down = min(part[held] * size[held], (1 - part[i]) * size[i])
        moved = up if draw * (up + down) < down else -down
        a, b = part[held] + moved / size[held], part[i] - moved / size[i]
        part[held], part[i] = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (a, b))
        if part[held] in (0, 1):
            held = i if part[i] not in (0, 1) else None
    return np.array(part, float), held


def _settle_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "row"], ignore_index=True)
    part, held = settle(rows["size"].to_numpy(), rows["part"].to_numpy(), int(rows["seed"].iloc[0]) & 0xFFFFFFFF)
    rows["part"], rows["open"] = part, rows.index == held
    return rows


def _shares(sized: DataFrame, weights: tuple[float, ...], most_copies: int, seed: int) -> DataFrame:
    """How often the mix takes the rows of each doc_id, source and size.

    Returns these columns, rows (how many there are), source_size, target, copies (that each
    row gets) and extra (rows that get one more).
    """
    # A row for each source, however many documents there are.
    sources = sorted(map(tuple, sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()),
                     key=lambda r: (r[0] is None, (r[0] or "").encode("utf-32-be")))
    targets = source_targets([r[1] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], most_copies)
    plan = sized.sparkSession.createDataFrame(
        [(name, size, target, target / size if size else 0.0, 1 + count // GROUP)
         for (name, size, count), target in zip(sources, targets)],
        "plan_source string, source_size long, target double, rate double, groups long")
    rows = sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    # Of equal rows together, a whole number is certain to get one more copy; chance decides on one row at most.
    wanted = F.when(F.col("size") > 0, F.col("rows") * (F.col("rate") - F.floor("rate"))).otherwise(0.0)
    rows = rows.withColumn("wanted", wanted).withColumn("part", F.col("wanted") - F.floor("wanted")).withColumn(
        "row", F.xxhash64("doc_id", "source", "size"))

    def level(open_rows: DataFrame, groups, n: int) -> DataFrame:
        dealt = open_rows.withColumn("group", F.pmod(F.xxhash64("row", F.lit(n)), groups)).withColumn(
            "seed", F.xxhash64("source", "group", F.lit(seed + n)))
        shape = "source string, row long, size long, part double, open boolean, groups long"
        return staged(dealt.withColumn("open", F.lit(True)).groupBy("source", "group").applyInPandas(
            lambda g: _settle_group(g)[["source", "row", "size", "part", "open", "groups"]], shape), f"mix-level-{n}")

    whole = rows.filter("part > 0").select("source", "row", "size", "part", "groups").dropDuplicates(["row"])
    settled, most_groups, n = [], max([1, *(1 + r[2] // GROUP for r in sources)]), 0
    left = level(whole, F.col("groups"), n)
    while most_groups > 1:
        settled.append(left.filter(~F.col("open")))
        n, most_groups = n + 1, -(-most_groups // GROUP)
        left = level(left.filter("open"), F.lit(most_groups), n)
    # One document of each source may still be open: it goes to the nearer side.
    settled.append(left)
    decided = settled[0].select("row", F.round("part").alias("drawn"))
    for s in settled[1:]:
        decided = decided.unionByName(s.select("row", F.round("part").alias("drawn")))
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.floor("rate"))
    extra = F.floor("wanted") + F.coalesce("drawn", F.lit(0))
    return rows.join(decided, "row", "left").select(
        "doc_id", "source", "size", "rows", "source_size", "target", copies.cast("long").alias("copies"), extra.cast("long").alias("extra"))


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Size is the number of words between ASCII white space. Sources in code-point order,
    null last, weigh ``weights`` in turn and share all words; none gives more than
    ``most_copies`` times its size. Returns doc_id, size, source_size, target, taken (copies
    times size) and copies, one row for each input row. Documents without words are taken
    once. A source's taken words differ from its target by half its largest document at
    most, however often rows are repeated or lack an id. Equal inputs give equal results.
    """
    sized = staged(docs.select("doc_id", "source", _size().alias("size")), "mix-sizes")
    each = _shares(sized, weights, most_copies, seed).withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    copies = F.col("copies") + (F.col("nth") <= F.col("extra")).cast("long")
    return each.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """The documents that ``mix_sources`` takes, each as often as it takes it."""
    sized = staged(docs.select("doc_id", "source", _size().alias("size")), "mix-sizes")
    keys = ["doc_id", "source", "size"]
    shares = _shares(sized, weights, most_copies, seed).select(F.xxhash64(*keys).alias("key"), F.struct(*keys).alias("of"), "copies", "extra")
    # A document travels as one struct, so that its columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("doc_id", "source", _size().alias("size")).alias("held"))
    rows = rows.withColumn("key", F.xxhash64("held.doc_id", "held.source", "held.size")).join(shares, "key").filter(
        F.col("held").eqNullSafe(F.col("of")))
    nth = F.row_number().over(Window.partitionBy("key", "held").orderBy(F.xxhash64("doc.text")))
    times = F.col("copies") + (F.col("nth") <= F.col("extra")).cast("long")
    return rows.withColumn("nth", nth).select("doc", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select("doc.*")

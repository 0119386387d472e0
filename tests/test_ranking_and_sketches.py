"""Top-k with ties, exact medians and frequent-item summaries against brute force."""

import random
import statistics

from pyspark.sql import functions as F

from shelfmart.operators.ranking import exact_median, top_k_with_ties
from shelfmart.operators.sketches import frequent_items


def test_top_k_with_ties_keeps_boundary_ties(spark):
    rnd = random.Random(3)
    rows = [(g, i, rnd.choice([1, 2, 2, 3, 5, 5, 5, 8])) for g in ("a", "b") for i in range(300)]
    rows += [("c", 1, 7)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = sorted((r.g, r.id, r["rank"]) for r in top_k_with_ties(df, ["g"], "v", 4, id_cols=["id"], buckets=8).collect())
    want = []
    for g in ("a", "b", "c"):
        vals = [(i, v) for gg, i, v in rows if gg == g]
        for i, v in vals:
            rank = 1 + sum(1 for _, w in vals if w > v)
            if rank <= 4:
                want.append((g, i, rank))
    assert got == sorted(want)


def test_exact_median_even_and_odd(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", 3.0), ("a", 10.0), ("b", 4.0), ("b", 1.0), ("b", 2.0), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": statistics.median([1, 3, 3, 10]), "b": 2.0, "c": None}


def test_frequent_items_error_bound(spark):
    rnd = random.Random(11)
    rows = []
    for site in ("MLA", "MLB"):
        rows += [(site, 1, 50)] * 40  # one seller holding most units
        rows += [(site, rnd.randrange(2, 500), rnd.randint(1, 5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "site string, seller long, units long").repartition(6)
    k = 20
    found = frequent_items(df, "site", "seller", "units", k).collect()
    est = {(r.site, r.seller): r.est for r in found}
    assert {(r.site, r.total) for r in found} == {(site, sum(u for s, _, u in rows if s == site)) for site in ("MLA", "MLB")}
    for site in ("MLA", "MLB"):
        exact = {}
        for s, sel, u in rows:
            if s == site:
                exact[sel] = exact.get(sel, 0) + u
        n = sum(exact.values())
        assert sum(1 for (s, _) in est if s == site) <= k
        for sel, u in exact.items():
            e = est.get((site, sel), 0)
            assert u - n / (k + 1) <= e <= u
        assert (site, 1) in est

"""Gains of copied listings and their controls, against a plain loop over all listings."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfmart import queries
from shelfmart.config import RunConfig
from shelfmart.operators.nearest import nearest_values
from shelfmart.sources import Sources
from tests.conftest import data_root
from tests.tables import write_tables

CFG = RunConfig()


def plain_effects(src):
    gmv = defaultdict(Decimal)
    sold = defaultdict(set)
    for r in src.bids.filter("photo_id = 'TODATE' AND ite_gmv_flag = 1 AND mkt_marketplace_id = 'TM'").collect():
        if r["tim_day_winning_date"] < CFG.run_date:
            gmv[r["sit_site_id"], r["ite_item_id"], r["tim_day_winning_date"]] += (r["bid_quantity_ok"] or 0) * (r["bid_base_current_price"] or 0)
            sold[r["sit_site_id"]].add(r["ite_item_id"])

    def total(site, item, start, first, last):
        return sum((gmv.get((site, item, start + dt.timedelta(days=n)), 0) for n in range(first, last + 1)), Decimal(0))

    cohort = {(r["sit_site_id"], r["ite_item_id"]): r["ite_auction_start"] for r in src.item_photos.collect()
              if r["ite_referrer_id"] == CFG.cohort_referrer_id and r["photo_id"] == "TODATE"
              and r["ite_auction_start"] >= CFG.cohort_start and r["sit_site_id"] in CFG.sites}
    copies, named = defaultdict(set), set()
    for r in src.item_links.collect():
        site = r["sit_site_id"]
        named |= {(site, r["catalog_item_id"]), (site, r["ite_item_id"])}
        if (site, r["catalog_item_id"]) in cohort:
            copies[site, r["ite_item_id"]].add(r["catalog_item_id"])
    cache = {}
    for (site, item), made in copies.items():
        start = min(cohort[site, c] for c in made)
        before = total(site, item, start, -14, -1)
        if start > CFG.run_date - dt.timedelta(days=14) or before <= 0:
            continue
        after = sum(total(site, i, start, 0, 13) for i in made | {item})
        if (site, start) not in cache:
            others = [(total(site, i, start, -14, -1), i) for i in sold[site] if (site, i) not in named]
            cache[site, start] = [(b, total(site, i, start, 0, 13)) for b, i in others if b > 0]
        least = min((abs(b - before) for b, _ in cache[site, start]), default=None)
        near = [(b, a) for b, a in cache[site, start] if abs(b - before) == least]
        if not near:
            yield site, item, start, before, after, 0, None, None, None
            continue
        b, a = (float(sum(x)) / len(near) for x in zip(*near))
        yield site, item, start, before, after, len(near), b, a, float(after - before) - (a - b)


def same(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=str), sorted(want, key=str)):
        assert tuple(g[:6]) == tuple(w[:6]) and g[6:] == pytest.approx(w[6:])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effects_equal_a_plain_loop(spark, folder):
    root = os.path.join(data_root(), folder)
    got = list(map(tuple, queries.cohort_control_effect(spark, root).collect()))
    same(got, list(plain_effects(Sources(spark, root))))
    assert got or folder == "odd"


def test_ties_copies_and_sites_without_controls(spark, scratch):
    start = dt.date(2020, 1, 10)

    def sale(item, days, price, site="MLA"):
        return {"bid_id": item, "tim_day_winning_date": start + dt.timedelta(days=days), "sit_site_id": site, "ite_item_id": item,
                "photo_id": "TODATE", "ite_gmv_flag": 1, "mkt_marketplace_id": "TM", "bid_quantity_ok": 1, "bid_base_current_price": Decimal(price)}

    def copy(item, site="MLA", day=start):
        return {"ite_item_id": item, "sit_site_id": site, "photo_id": "TODATE", "ite_auction_start": day, "ite_referrer_id": CFG.cohort_referrer_id}

    def link(copy, item, var, site="MLA"):
        return {"catalog_item_id": copy, "sit_site_id": site, "ite_item_id": item, "ite_var_id": var}

    write_tables(spark, scratch, {
        "item_photos": [copy(100), copy(101, day=start + dt.timedelta(days=3)), copy(200, "MLB")],
        "item_links": [link(100, 1, 0), link(100, 1, 7), link(101, 1, 0), link(200, 2, 0, "MLB")],
        "bids": [sale(1, -14, 100), sale(1, -15, 999), sale(1, 0, 60), sale(100, 13, 70), sale(101, 5, 30), sale(1, 14, 999),
                 sale(3, -1, 90), sale(3, 2, 50), sale(4, -3, 110), sale(5, -2, 110), sale(5, 1, 40), sale(6, -2, 300), sale(2, -1, 10, "MLB")]})
    got = {r["sit_site_id"]: tuple(r[1:]) for r in queries.cohort_control_effect(spark, scratch).collect()}
    assert got["MLA"][:5] == (1, start, 100, 160, 3) and got["MLA"][5:] == pytest.approx((310 / 3, 30, 60 - (30 - 310 / 3)))
    assert got["MLB"] == (2, start, 10, 0, 0, None, None, None)


def test_nearest_values_equal_all_pairs(spark):
    points = spark.range(400).selectExpr("id % 3 AS k", "CAST(1 + pmod(hash(id), 100000) / 7 AS DECIMAL(18,2)) AS v")
    values = spark.range(150).selectExpr("id % 2 AS k", "CAST(1 + pmod(hash(id, 1), 100000) / 7 AS DECIMAL(18,2)) AS v").union(
        points.limit(20)).union(points.selectExpr("k", "v + 1").limit(20)).filter(F.col("k") < 2)
    held = {(r["k"], r["v"]) for r in values.collect()}
    want = set()
    for k, v in {tuple(r) for r in points.collect()}:
        least = min((abs(x - v) for g, x in held if g == k), default=None)
        want |= {(k, v, x) for g, x in held if g == k and abs(x - v) == least}
    got = [tuple(r) for r in nearest_values(points, values, ["k"], "v").collect()]
    assert len(got) == len(want) and set(got) == want

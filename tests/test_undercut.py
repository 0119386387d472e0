"""Undercut alerts: the same whichever stream comes first, and none lost or repeated by a restart."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from shelfmart.sources.schemas import COMPETITOR_CHANGES, PRODUCT_CHANGES
from shelfmart.streaming.undercut import FIELDS, NO_STATE_PRICE, settle, stream_undercut_alerts

START = dt.datetime(2020, 1, 1)


def made_changes():
    """Change logs made up for the test, with copies, equal times, missing prices and offers before any state."""
    rng = random.Random(3)
    prices = [Decimal(n) / 100 for n in (995, 1000, 1000, 1001, 2000, 2 ** 59 + 1)] + [None]

    def times(n):
        return sorted(START + dt.timedelta(hours=rng.randrange(300)) for _ in range(n))

    states = [(rng.randrange(4), "MLA", t, "d", rng.choice(["active", "active", "paused"]), rng.choice([7, 2 ** 60 + 1]), rng.choice(prices))
              for t in times(60)]
    offers = [(rng.randrange(5), "MLA", f"o{rng.randrange(3)}", "s", t, rng.choice(prices)) for t in times(150)]
    states = list({(r[0], r[2]): r for r in states}.values())
    offers = list({(r[0], r[2], r[4]): r for r in offers}.values())
    return states, offers


def plain_alerts(states, offers):
    for product, site, offer, _, at, price in offers:
        held = max((s for s in states if s[0] == product and s[2] <= at), key=lambda s: s[2], default=None)
        if held and held[4] == "active" and None not in (held[6], price) and held[6] > price:
            yield site, product, offer, at, price, held[5], held[6], held[6] - price


def deliver(spark, folder, rows, schema, parts, first=0):
    """Consecutive rows in files of their own, every row twice."""
    at = schema.fieldNames().index("chg_dttm")
    rows = sorted(rows, key=lambda r: r[at])
    for i in range(parts):
        some = rows[len(rows) * i // parts:len(rows) * (i + 1) // parts]
        spark.createDataFrame(some * 2, schema).coalesce(1).write.parquet(f"{folder}/f{first + i:03d}")


def end(schema):
    return [tuple(dt.datetime(2100, 1, 1) if f == "chg_dttm" else None for f in schema.fieldNames())]


@pytest.mark.parametrize("state_files, offer_files", [(1, 5), (5, 1)])
def test_alerts_dont_depend_on_the_order_of_reading(spark, scratch, state_files, offer_files):
    states, offers = made_changes()
    deliver(spark, scratch + "/states", states, PRODUCT_CHANGES, state_files)
    deliver(spark, scratch + "/offers", offers, COMPETITOR_CHANGES, offer_files)
    deliver(spark, scratch + "/states", end(PRODUCT_CHANGES), PRODUCT_CHANGES, 1, 100)
    deliver(spark, scratch + "/offers", end(COMPETITOR_CHANGES), COMPETITOR_CHANGES, 1, 100)
    stream_undercut_alerts(spark, scratch + "/offers/f*", scratch + "/states/f*", scratch + "/out", scratch + "/checkpoint")
    want = sorted(plain_alerts(states, offers))
    assert len(want) > 10 and sorted(map(tuple, spark.read.parquet(scratch + "/out").collect())) == want


def test_a_restart_neither_loses_nor_repeats_alerts(spark, scratch):
    states, offers = made_changes()
    half = START + dt.timedelta(hours=150)
    for n, late in enumerate((False, True)):
        # Offers run ahead of the states: the first run has to keep those that it can't judge yet.
        deliver(spark, scratch + "/offers", [r for r in offers if (r[4] >= half + dt.timedelta(hours=60)) == late], COMPETITOR_CHANGES, 2, 10 * n)
        deliver(spark, scratch + "/states", [r for r in states if (r[2] >= half) == late], PRODUCT_CHANGES, 2, 10 * n)
        if late:
            deliver(spark, scratch + "/states", end(PRODUCT_CHANGES), PRODUCT_CHANGES, 1, 100)
            deliver(spark, scratch + "/offers", end(COMPETITOR_CHANGES), COMPETITOR_CHANGES, 1, 100)
        for _ in range(2):
            stream_undercut_alerts(spark, scratch + "/offers/f*", scratch + "/states/f*", scratch + "/out", scratch + "/checkpoint")
        if not late:
            assert 0 < spark.read.parquet(scratch + "/out").count() < len(list(plain_alerts(states, offers)))
    assert sorted(map(tuple, spark.read.parquet(scratch + "/out").collect())) == sorted(plain_alerts(states, offers))


def test_many_products_are_judged_at_once():
    """One call tells the products of a group apart and keeps the last state of each."""
    rows = [("MLA", 1, 10, None, 500, "7"), ("MLA", 1, 20, "a", 499, None), ("MLA", 1, 20, None, 400, "8"), ("MLA", 1, 30, "a", 399, None),
            ("MLA", 2, 15, "b", 1, None), ("MLB", 1, 5, None, NO_STATE_PRICE, None), ("MLB", 1, 6, "c", 1, None), ("MLB", 1, 7, None, 9, None)]
    alerts, kept = settle(pd.DataFrame(rows + rows, columns=list(FIELDS)), 30)
    assert alerts.empty
    alerts, kept = settle(pd.concat([kept, pd.DataFrame([("MLB", 1, 31, "c", 8, None)], columns=list(FIELDS))]), 32)
    assert alerts[["site", "product", "at", "winner_price"]].values.tolist() == [["MLA", 1, 30, 400], ["MLB", 1, 31, 9]]
    assert kept[["site", "product", "at"]].values.tolist() == [["MLA", 1, 20], ["MLB", 1, 7]]

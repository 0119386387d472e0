"""Hand-computed cases of supply, adoption, readiness and cohort reports. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from shelfmart.plans import cohort, listings, scorecard, targets
from tests.test_hand_cases import CFG, Y, bid, build, catalog, item, status

__all__ = ["build"]  # a fixture


def live(seller=7, n=3, in_catalog=1, prd=1, dom="DOM_A", day=Y, site="MLA"):
    return dict(tim_day=day, sit_site_id=site, cus_cust_id_sel=seller, dom_domain_id=dom, ctlg_prod_id=prd, livelistings=n,
                livelistings_catalog=in_catalog)


def optin(item_id, seller=7, eligible=1, competing=0, day=Y, prd=1, var=0):
    return dict(tim_day=day, sit_site_id="MLA", ite_item_id=item_id, ite_var_id=var, cus_cust_id_sel=seller, ctlg_prod_id=prd,
                ite_opt_elegible=eligible, ite_var_opt_competing=competing, ite_var_opt_ready_for_optin=1)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_readiness_counts_offers_and_winners(build):
    src = build(catalog_products=[catalog(), catalog(prd=2), catalog(prd=3), catalog(prd=4)],
                product_status=[status(winner=10), status(prd=2), status(prd=3, winner=9), status(prd=4, st="paused", winner=5)],
                item_photos=[], live_listings=[live(), live(prd=2), live(prd=3, in_catalog=0), live(prd=4)])
    assert rows(scorecard.product_readiness_history(src, CFG), "tim_day_winning_date", "dom_domain_id", "bb_ready", "bb_with_offer",
                "bb_with_winner") == [(Y, "DOM_A", 3, 2, 1)]


def test_cohort_status_counts_current_listings_once(build):
    cohort_item = dict(ite_referrer_id=CFG.cohort_referrer_id)
    src = build(item_photos=[item(**cohort_item), item(**cohort_item), item(ite_item_id=11, ite_item_status="paused", **cohort_item),
                             item(ite_item_id=12, photo_id="202001", **cohort_item), item(ite_item_id=13),
                             item(ite_item_id=14, ite_auction_start=dt.date(2019, 12, 1), **cohort_item)])
    got = [tuple(r) for r in cohort.cohort_status_history(src, CFG).collect()]
    assert sorted(got) == [(Y, "MLA", "DOM_A", "active", 1), (Y, "MLA", "DOM_A", "paused", 1)]


def test_products_that_sold_without_catalog_supply_are_gaps(build):
    src = build(catalog_products=[catalog(), catalog(prd=2), catalog(prd=3)], product_status=[status(), status(prd=2), status(prd=3)], item_photos=[],
                live_listings=[live(in_catalog=0), live(prd=2)], bids=[bid(bid_quantity_ok=4), bid(ctlg_prod_id=2), bid(ctlg_prod_id=3, bid_quantity_ok=0)])
    assert rows(scorecard.supply_gap_products(src, CFG), "prd_product_id", "dom_domain_id", "ll", "si", "gmv") == [(1, "DOM_A", 3, 4, 40)]


def test_account_managers_hold_each_candidate_once(build):
    stint = dict(ite_official_store_id=0, fecha_desde=dt.date(2019, 1, 1), fecha_hasta=None, asesor="m", asesor_id=1, tipofoco="f")
    sellers = [dict(cus_cust_id=s, sit_site_id="MLA", cus_nickname=f"s{s}", cus_created_dt=Y, portfolio=[stint] if s < 9 else None) for s in (7, 8, 9)]
    src = build(optin_history=[optin(1), optin(2, seller=8, competing=1), optin(3, seller=9)], catalog_products=[catalog()],
                item_photos=[item(ite_item_id=1), item(ite_item_id=1, ite_item_title="other")], sellers=sellers)
    assert rows(targets.advisor_target_summary(src, CFG), "asesor_id", "candidates", "sellers", "rows", "en_bb_avg") == [(1, 2, 2, 3, 1 / 3)]


def test_prices_of_exactly_three_medians_are_no_anomaly(build):
    def product(prd, *prices):
        return [bid(ctlg_prod_id=prd, bid_id=100 * prd + i, bid_base_current_price=p) for i, p in enumerate(prices)]

    src = build(bids=product(1, "0.70", "0.70", "0.70", "2.10", "2.11") + product(2, "2.10", "2.10", "2.10", "0.70", "0.69")
                + product(3, 1, 1, 1, 9))
    assert rows(listings.price_anomaly_flags(src, CFG), "bid_id", "median_price") == [(104, 0.7), (204, 2.1)]

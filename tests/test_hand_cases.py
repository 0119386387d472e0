"""Hand-computed cases on tiny built tables: fan-outs, NULL handling and join quirks
the marts must keep. All rows are made up for the tests."""

import datetime as dt
import decimal
import os

import pytest

from shelfmart.config import RunConfig
from shelfmart.plans import cohort, listings, scorecard
from shelfmart.sources import Sources
from shelfmart.sources.schemas import SCHEMAS

from tests.tables import write_tables

CFG = RunConfig()
Y = CFG.yesterday
TS = dt.datetime(2020, 1, 31, 12, 0)


def catalog(site="MLA", prd=1, dom="DOM_A", parent=None):
    return dict(prd_product_id=prd, sit_site_id=site, prd_name=f"P{prd}", dom_domain_id=dom, prd_parent_id=parent,
                prd_created_dt=dt.date(2019, 1, 1))


def status(site="MLA", prd=1, dom="DOM_A", st="active", winner=None, price=None):
    return dict(prd_product_id=prd, sit_site_id=site, dom_domain_id=dom, status=st, aud_ins_dt=TS,
                ite_item_id_winner=winner, ite_price_winner=price)


def bid(**kw):
    base = dict(bid_id=1, tim_day_winning_date=Y, sit_site_id="MLA", ite_item_id=10, ctlg_prod_id=1,
                ite_catalog_product_id_str="MLA1", ite_catalog_listing=1, dom_domain_id="DOM_A", ord_order_id=100,
                cus_cust_id_sel=7, photo_id="TODATE", ite_gmv_flag=1, mkt_marketplace_id="TM", bid_quantity_ok=1,
                bid_current_price=10, bid_site_current_price=10, bid_base_current_price=10, aud_ins_dttm=TS)
    base.update(kw)
    for k in ("bid_current_price", "bid_site_current_price", "bid_base_current_price"):
        if base[k] is not None:
            base[k] = decimal.Decimal(str(base[k]))
    return base


def case(cid, ctype, order=100, site="MLA", reason=None):
    return dict(case_id=cid, case_type=ctype, ord_order_id=order, sit_site_id=site, case_created_dttm=TS,
                cla_reason_detail=reason)


def item(**kw):
    base = dict(ite_item_id=10, sit_site_id="MLA", photo_id="TODATE", cus_cust_id_sel=7, ctlg_prod_id=1,
                ite_dom_domain_id="DOM_A", ite_item_title="t", ite_catalog_listing=1, ite_auction_start=dt.date(2019, 12, 20),
                ite_status="active", ite_item_status="active", ite_ll_flag=1, ite_condition="new", ite_current_price=None,
                ite_referrer_id=None, ite_official_store_id=None)
    base.update(kw)
    return base


@pytest.fixture()
def build(spark, scratch):
    def _build(**tables):
        return Sources(spark, write_tables(spark, os.path.join(scratch, "src"), tables))
    return _build


def test_live_supply_counts_once_per_current_listing(build):
    live = [dict(tim_day=Y, sit_site_id="MLA", cus_cust_id_sel=7, dom_domain_id="DOM_A", ctlg_prod_id=1, livelistings=2,
                 livelistings_catalog=1)]
    items = [item(ite_item_id=i) for i in (10, 11, 12)]
    src = build(catalog_products=[catalog()], product_status=[status()], item_photos=items, live_listings=live)
    r = scorecard.product_supply(src, CFG).collect()[0]
    assert (r.ll, r.ll_bb, r.ls, r.ls_bb) == (6, 3, 1, 1)
    src = build(catalog_products=[catalog()], product_status=[status()], item_photos=[item(ctlg_prod_id=99)],
                live_listings=live)
    assert scorecard.product_supply(src, CFG).collect()[0].ll == 2


def test_competitor_price_needs_a_qualifying_listing(build):
    comp = [dict(sit_site_id="MLA", prd_product_id=1, photo_id="TODATE", comp_offer_id="o", comp_source="s",
                 comp_item_price=decimal.Decimal("9.00"), comp_seen_dttm=TS)]
    src = build(catalog_products=[catalog()], product_status=[status()], competitor_prices=comp,
                item_photos=[item(ite_catalog_listing=0, ite_condition="used")],
                live_listings=[dict(tim_day=Y, sit_site_id="MLA", cus_cust_id_sel=7, dom_domain_id="DOM_A",
                                    ctlg_prod_id=5, livelistings=1, livelistings_catalog=0)],
                bids=[bid(ctlg_prod_id=5)])
    assert scorecard.price_benchmarks(src, CFG).count() == 0
    r = scorecard.product_scorecard(src, CFG).collect()
    assert len(r) == 1 and r[0].precio_vip is None and r[0].precio_comp is None


def link(catalog_listing, original):
    return dict(zip(SCHEMAS["item_links"].names, (catalog_listing, "MLA", original, 0, Y)))


def test_each_sale_line_of_an_order_counts_its_claims(build):
    cohort_item = item(ite_item_id=10, ite_referrer_id=CFG.cohort_referrer_id)
    sales = [bid(bid_id=i, ord_order_id=order, ite_item_id=listing, ite_variation_id=None, bid_base_current_price=4)
             for i, (order, listing) in enumerate([(1, 10), (1, 10), (2, 20), (2, 20)])]
    src = build(item_photos=[cohort_item], bids=sales, item_links=[link(10, 20)],
                order_cases=[case(1, "claim", order=1, reason="A"), case(2, "claim", order=2, reason="A")])
    got = {r.site_bb: (r.cant_cases, float(r.gmv_bb)) for r in cohort.cohort_claims(src, CFG).collect()}
    assert got == {"BB": (2, 8.0), "SITE": (2, 8.0)}


def test_snapshot_diff_compares_sets_of_values(build):
    def both(listing, old, new):
        return [item(ite_item_id=listing, photo_id=photo, ite_item_title=title)
                for photo, titles in (("202001", old), ("TODATE", new)) for title in titles]
    src = build(item_photos=both(1, [None], [""]) + both(2, ["a|b"], ["a", "b"]) + both(3, [None, "a"], ["a", None]))
    got = {r.ite_item_id: (r.change, r.old_value, r.new_value) for r in listings.listing_snapshot_diff(src, CFG).collect()}
    assert got == {1: ("title", "", ""), 2: ("title", "a|b", "a|b")}


def test_unclaimed_sales_sit_in_the_null_reason_group(build):
    cohort_item = item(ite_item_id=10, ite_referrer_id=CFG.cohort_referrer_id)
    sales = [bid(bid_id=1, ord_order_id=1, bid_base_current_price=10), bid(bid_id=2, ord_order_id=2, bid_base_current_price=5),
             bid(bid_id=3, ord_order_id=3, bid_base_current_price=7)]
    claims = [case(1, "claim", order=1, reason="A"), case(2, "claim", order=1, reason="A"), case(3, "claim", order=3)]
    src = build(item_photos=[cohort_item], bids=sales, order_cases=claims,
                item_links=[link(99, 98)])
    got = {r.cla_reason_detail: (r.cant_cases, float(r.gmv_bb)) for r in cohort.cohort_claims(src, CFG).collect()}
    assert got == {"A": (2, 20.0), None: (1, 12.0)}


def test_original_listing_sales_match_variation_zero_only(build):
    cohort_item = item(ite_item_id=10, ite_referrer_id=CFG.cohort_referrer_id)
    sales = [bid(bid_id=1, ite_item_id=20, ite_variation_id=None, bid_quantity_ok=3),
             bid(bid_id=2, ite_item_id=20, ite_variation_id=2, bid_quantity_ok=5)]
    links = [link(10, 20)]
    src = build(item_photos=[cohort_item], bids=sales, item_links=links)
    got = [(r.ite_item_id, r.site_bb, r.si) for r in cohort.cohort_sales(src, CFG).collect()]
    assert got == [(10, "SITE", 3)]


def test_target_list_keeps_a_row_per_title(build):
    from shelfmart.plans import targets

    opt = [dict(tim_day=Y, sit_site_id="MLA", ite_item_id=10, ite_var_id=v, cus_cust_id_sel=7, ctlg_prod_id=1,
                ite_opt_elegible=1, ite_var_opt_competing=comp, ite_var_opt_ready_for_optin=ready)
           for v, comp, ready in ((1, 1, 0), (2, 0, 1))]
    stint = dict(ite_official_store_id=0, fecha_desde=dt.date(2019, 1, 1), fecha_hasta=None, asesor="m", asesor_id=1,
                 tipofoco="f")
    src = build(optin_history=opt, catalog_products=[catalog()],
                item_photos=[item(ite_item_title="old title", photo_id="202001"), item(ite_item_title="new title")],
                sellers=[dict(cus_cust_id=7, sit_site_id="MLA", cus_nickname="n", cus_created_dt=dt.date(2019, 1, 1),
                              portfolio=[stint])])
    got = sorted((r.ite_item_title, r.optineable, r.en_bb) for r in targets.commercial_targets(src, CFG).collect())
    assert got == [("new title", 1.0, 0.5), ("old title", 1.0, 0.5)]


def test_orphan_parent_is_its_own_parent_in_the_hierarchy_only(build):
    from shelfmart.plans import scope

    src = build(catalog_products=[catalog(parent="MLA999")], product_status=[status()],
                item_photos=[item()], live_listings=[dict(tim_day=Y, sit_site_id="MLA", cus_cust_id_sel=7,
                                                          dom_domain_id="DOM_A", ctlg_prod_id=1, livelistings=1,
                                                          livelistings_catalog=1)],
                bids=[bid()], competitor_prices=[dict(sit_site_id="MLA", prd_product_id=1, photo_id="OLD",
                                                      comp_offer_id="o", comp_source="s", comp_seen_dttm=TS)])
    h = scope.product_hierarchy(src).collect()[0]
    assert (h.rama, h.par_id, h.par_name) == ("parent", 1, "P1")
    s = scorecard.product_scorecard(src, CFG).collect()[0]
    assert (s.prd_parent_id, s.par_name) == (999, None)

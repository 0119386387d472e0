"""Approximate aggregates stay within their stated error against exact counts."""

from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.plans import approx
from shelfmart.sources import Sources


def _month(src, cfg):
    return src.bids.filter((F.col("photo_id") == "TODATE") & (F.col("ite_gmv_flag") == 1)
                           & F.col("tim_day_winning_date").between(F.lit(cfg.days_back(31)), F.lit(cfg.yesterday)))


def test_distinct_sellers_within_bounds(spark, sf001):
    src, cfg = Sources(spark, sf001), RunConfig()
    keys = ["tim_day_winning_date", "sit_site_id", "dom_domain_id"]
    exact = _month(src, cfg).groupBy(*keys).agg(F.countDistinct("cus_cust_id_sel").alias("exact"))
    est = approx.approx_distinct_sellers(src, cfg)
    j = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in keys], "full").collect()
    assert len(j) == exact.count() == est.count()
    for r in j:
        err = abs(r.sellers - r.exact)
        assert err <= 0.05 * r.exact or (r.exact < 100 and err <= 2)


def test_price_quantiles_rank_within_one_percent(spark, sf001):
    src, cfg = Sources(spark, sf001), RunConfig()
    rows = approx.approx_price_quantiles(src, cfg).collect()
    values = src.item_photos.filter((F.col("photo_id") == "TODATE") & (F.col("ite_status") == "active")
                                    & F.col("ite_current_price").isNotNull()).select(
        "sit_site_id", "ite_dom_domain_id", F.col("ite_current_price").cast("double").alias("v")).collect()
    groups = {}
    for v in values:
        groups.setdefault((v.sit_site_id, v.ite_dom_domain_id), []).append(v.v)
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r.sit_site_id, r.ite_dom_domain_id)])
        n = len(vals)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            lo = sum(1 for x in vals if x < q)
            hi = sum(1 for x in vals if x <= q)
            assert lo - slack <= p * n <= hi + slack


def test_heavy_sellers_found_with_bounded_error(spark, sf001):
    src, cfg = Sources(spark, sf001), RunConfig()
    units = _month(src, cfg).groupBy("sit_site_id", "cus_cust_id_sel").agg(F.sum("bid_quantity_ok").alias("u")).collect()
    totals, exact = {}, {}
    for r in units:
        totals[r.sit_site_id] = totals.get(r.sit_site_id, 0) + (r.u or 0)
        exact[(r.sit_site_id, r.cus_cust_id_sel)] = r.u or 0
    got = {(r.sit_site_id, r.cus_cust_id_sel): r.est_units for r in approx.approx_heavy_sellers(src, cfg).collect()}
    for key, u in exact.items():
        n = totals[key[0]]
        if u >= 0.01 * n:
            assert key in got
        if key in got:
            assert u >= (0.01 - 0.001) * n
            assert u - 0.001 * n <= got[key] <= u + 0.001 * n

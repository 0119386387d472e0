"""Approximate aggregates for dashboards refreshed many times a day: distinct
sellers (HyperLogLog++), price quantiles (Greenwald–Khanna) and heavy sellers
(mergeable Misra–Gries summaries)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import current_photo
from shelfmart.operators.sketches import frequent_items
from shelfmart.sources import Sources


def _month_counted(src: Sources, cfg: RunConfig) -> DataFrame:
    return src.bids.filter(
        current_photo(cfg) & (F.col("ite_gmv_flag") == 1)
        & F.col("tim_day_winning_date").between(F.lit(cfg.days_back(cfg.sales_days)), F.lit(cfg.yesterday)))


def approx_distinct_sellers(src: Sources, cfg: RunConfig, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sellers per day, site and domain over a month (1 % standard error)."""
    return _month_counted(src, cfg).groupBy("tim_day_winning_date", "sit_site_id", "dom_domain_id").agg(
        F.approx_count_distinct("cus_cust_id_sel", rsd).alias("sellers"))


def approx_price_quantiles(src: Sources, cfg: RunConfig, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of active current listing prices."""
    v = src.item_photos.filter(current_photo(cfg) & (F.col("ite_status") == "active")
                               & F.col("ite_current_price").isNotNull())
    q = F.percentile_approx(F.col("ite_current_price").cast("double"), [0.5, 0.9], accuracy)
    out = v.groupBy("sit_site_id", "ite_dom_domain_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("sit_site_id", "ite_dom_domain_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_sellers(src: Sources, cfg: RunConfig, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Sellers with at least phi of their site's monthly units, in one pass over the sale lines.

    Per-partition Misra–Gries summaries with ceil(1/eps) counters per site bound the
    undercount by eps·N; a seller is reported when its estimate reaches (phi − eps)·N,
    so every seller at or above phi·N appears and none below (phi − eps)·N does.
    """
    sales = _month_counted(src, cfg).select("sit_site_id", "cus_cust_id_sel", "bid_quantity_ok")
    k = math.ceil(1.0 / eps)
    est = frequent_items(sales, "sit_site_id", "cus_cust_id_sel", "bid_quantity_ok", k)
    return est.filter(F.col("sit_site_id").isNotNull() & (F.col("est") >= F.lit(phi - eps) * F.col("total"))).select(
        "sit_site_id", "cus_cust_id_sel", F.col("est").alias("est_units"))

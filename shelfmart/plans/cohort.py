"""Referral-cohort reports: catalog listings created for one referrer, their sales on
the listing itself ('BB') and on the original listing variations they replace
('SITE'), claims by reason, cumulative GMV, lift and daily status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import TOTAL_MONEY, current_photo, in_sites, sale_value, tm_sale
from shelfmart.sources import Sources

ARM_BB, ARM_SITE = "BB", "SITE"


def cohort_items(src: Sources, cfg: RunConfig) -> DataFrame:
    """Current listings of the referral cohort in reported sites."""
    return src.item_photos.filter(
        (F.col("ite_referrer_id") == F.lit(cfg.cohort_referrer_id).cast("bigint")) & current_photo(cfg)
        & (F.col("ite_auction_start") >= F.lit(cfg.cohort_start)) & in_sites(cfg)
    ).select("ite_item_id", "sit_site_id", "ite_dom_domain_id", "ite_item_status", "ite_auction_start")


def _cohort_sales_lines(src: Sources, cfg: RunConfig, by_order: bool) -> DataFrame:
    """Cohort-period sales pre-aggregated per listing, variation, day (and order)."""
    bids = src.bids.filter(
        current_photo(cfg) & (F.col("ite_gmv_flag") == 1) & tm_sale(cfg)
        & F.col("tim_day_winning_date").between(F.lit(cfg.cohort_start), F.lit(cfg.yesterday)))
    keys = [F.col("ite_item_id").alias("_b_item"), F.col("sit_site_id").alias("_b_site"),
            F.coalesce(F.col("ite_variation_id"), F.lit(0).cast("bigint")).alias("_b_var"), "tim_day_winning_date"]
    if by_order:
        keys.append("ord_order_id")
    return bids.groupBy(*keys).agg(F.sum("bid_quantity_ok").alias("_si"),
                                   F.sum(sale_value()).alias("_gmv"), F.count(F.lit(1)).alias("_lines"))


def cohort_attributed_sales(src: Sources, cfg: RunConfig, by_order: bool = False) -> DataFrame:
    """Both arms of cohort sales, reported under the cohort listing's id, domain and status."""
    cohort = cohort_items(src, cfg)
    lines = _cohort_sales_lines(src, cfg, by_order)
    bb = cohort.join(lines, (cohort["ite_item_id"] == lines["_b_item"]) & (cohort["sit_site_id"] == lines["_b_site"]),
                     "inner").withColumn("site_bb", F.lit(ARM_BB))
    links = src.item_links.select(F.col("catalog_item_id").alias("_l_bb"), F.col("sit_site_id").alias("_l_site"),
                                  F.col("ite_item_id").alias("_l_item"), F.col("ite_var_id").alias("_l_var"))
    linked = cohort.join(links, (cohort["ite_item_id"] == links["_l_bb"]) & (cohort["sit_site_id"] == links["_l_site"]),
                         "inner")
    site = linked.join(lines, (linked["_l_item"] == lines["_b_item"]) & (linked["_l_site"] == lines["_b_site"])
                       & (linked["_l_var"] == lines["_b_var"]), "inner").withColumn("site_bb", F.lit(ARM_SITE))
    cols = ["tim_day_winning_date", "sit_site_id", "ite_dom_domain_id", "ite_item_id", "ite_item_status", "site_bb",
            "_si", "_gmv", "_lines"] + (["ord_order_id"] if by_order else [])
    return bb.select(*cols).unionByName(site.select(*cols))


def cohort_sales(src: Sources, cfg: RunConfig) -> DataFrame:
    """Units and GMV per day for each cohort listing and arm."""
    s = cohort_attributed_sales(src, cfg)
    return s.groupBy("tim_day_winning_date", "sit_site_id", "ite_dom_domain_id", "ite_item_id", "ite_item_status",
                     "site_bb").agg(
        F.coalesce(F.sum("_si"), F.lit(0)).cast("bigint").alias("si"),
        F.coalesce(F.sum("_gmv"), F.lit(0).cast(TOTAL_MONEY)).cast(TOTAL_MONEY).alias("gmv"))


def cohort_claims(src: Sources, cfg: RunConfig) -> DataFrame:
    """Claims by reason on cohort sales (both arms).

    Each sale line counts every claim of its order, and its GMV repeats once per claim.

    Sales without a claim fall in the NULL-reason group, which is kept only when
    it also holds a claim with a NULL reason.
    """
    s = cohort_attributed_sales(src, cfg, by_order=True)
    claims = src.order_cases.filter(F.col("case_type") == "claim").groupBy(
        F.col("ord_order_id").alias("_x_order"), F.col("sit_site_id").alias("_x_site"), "cla_reason_detail").agg(
        F.count(F.lit(1)).alias("_n"))
    j = s.join(claims, (s["ord_order_id"] == claims["_x_order"]) & (s["sit_site_id"] == claims["_x_site"]), "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    out = j.groupBy("tim_day_winning_date", "sit_site_id", "ite_dom_domain_id", "ite_item_id", "site_bb",
                    "cla_reason_detail").agg(
        F.sum(n * F.col("_lines")).cast("bigint").alias("cant_cases"),
        F.coalesce(F.sum(F.col("_gmv") * F.greatest(n, F.lit(1))), F.lit(0).cast(TOTAL_MONEY)).cast(TOTAL_MONEY)
        .alias("gmv_bb"))
    return out.filter(F.col("cant_cases") > 0)


def cohort_status_history(src: Sources, cfg: RunConfig) -> DataFrame:
    """Distinct cohort listings per site, domain and listing status, stamped D-1."""
    c = cohort_items(src, cfg)
    return c.groupBy("sit_site_id", F.col("ite_dom_domain_id").alias("dom_domain_id"), "ite_item_status").agg(
        F.countDistinct("ite_item_id").alias("items")).select(
        F.lit(cfg.yesterday).alias("tim_day_winning_date"), "sit_site_id", "dom_domain_id", "ite_item_status", "items")


def cohort_cumulative_gmv(src: Sources, cfg: RunConfig) -> DataFrame:
    """Daily and running GMV since cohort start per site and arm.

    The running sum is a window over one site and arm, whose rows are days, so a
    window partition holds at most one row per day.
    """
    daily = cohort_sales(src, cfg).groupBy("tim_day_winning_date", "sit_site_id", "site_bb").agg(
        F.sum("gmv").alias("gmv_day"))
    w = Window.partitionBy("sit_site_id", "site_bb").orderBy("tim_day_winning_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("tim_day_winning_date", "sit_site_id", "site_bb",
                        F.col("gmv_day").cast(TOTAL_MONEY).alias("gmv_day"),
                        F.sum("gmv_day").over(w).cast(TOTAL_MONEY).alias("gmv_cum"))


def cohort_lift(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per cohort listing: GMV on the catalog listing, on the original, and the catalog share."""
    s = cohort_sales(src, cfg)
    zero = F.lit(0).cast(TOTAL_MONEY)
    out = s.groupBy("sit_site_id", "ite_item_id").agg(
        F.coalesce(F.sum(F.when(F.col("site_bb") == ARM_BB, F.col("gmv"))), zero).cast(TOTAL_MONEY).alias("gmv_bb"),
        F.coalesce(F.sum(F.when(F.col("site_bb") == ARM_SITE, F.col("gmv"))), zero).cast(TOTAL_MONEY).alias("gmv_site"))
    total = F.col("gmv_bb").cast("double") + F.col("gmv_site").cast("double")
    return out.withColumn("bb_share", F.when(total != 0, F.col("gmv_bb").cast("double") / total))

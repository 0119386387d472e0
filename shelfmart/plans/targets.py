"""Account-manager views: yesterday's opt-in target list of managed sellers, its
per-manager summary, and the GMV credited to managers through portfolio stints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import current_photo, in_sites, sale_value, tm_sale
from shelfmart.plans.segments import stint_days, with_store
from shelfmart.sources import Sources

TARGET_KEYS = ["tim_day", "sit_site_id", "cus_cust_id_sel", "dom_domain_id", "cus_nickname", "asesor", "asesor_id",
               "tipofoco", "ite_item_id", "ite_item_title"]


def commercial_targets(src: Sources, cfg: RunConfig) -> DataFrame:
    """Opt-in candidate listings of sellers with an open managed-portfolio stint.

    Candidates are yesterday's variations ready to opt in or already competing,
    with the catalog domain and every title the listing had in any snapshot.
    """
    h = src.optin_history.filter(
        in_sites(cfg) & (F.col("tim_day") == F.lit(cfg.yesterday))
        & ((F.col("ite_var_opt_ready_for_optin") == 1) | (F.col("ite_var_opt_competing") == 1)))
    cat = src.catalog_products.select(F.col("prd_product_id").alias("_c_prd"), F.col("sit_site_id").alias("_c_site"),
                                      "dom_domain_id")
    cand = h.join(cat, (h["ctlg_prod_id"] == cat["_c_prd"]) & (h["sit_site_id"] == cat["_c_site"]), "inner")
    titles = src.item_photos.select(F.col("ite_item_id").alias("_t_item"), F.col("sit_site_id").alias("_t_site"),
                                    "ite_item_title")
    cand = cand.join(titles, (cand["ite_item_id"] == titles["_t_item"]) & (cand["sit_site_id"] == titles["_t_site"]),
                     "left")
    managers = src.sellers.select(
        F.col("cus_cust_id").alias("_s_seller"), F.col("sit_site_id").alias("_s_site"), "cus_nickname",
        F.explode("portfolio").alias("p")).filter(F.col("p.fecha_hasta").isNull()).select(
        "_s_seller", "_s_site", "cus_nickname", F.col("p.asesor").alias("asesor"),
        F.col("p.asesor_id").alias("asesor_id"), F.col("p.tipofoco").alias("tipofoco"))
    j = cand.join(managers, (cand["cus_cust_id_sel"] == managers["_s_seller"])
                  & (cand["sit_site_id"] == managers["_s_site"]), "inner")
    optineable = F.when((F.col("ite_var_opt_ready_for_optin") == 1) | (F.col("ite_var_opt_competing") == 1), 1).otherwise(0)
    return j.withColumn("tim_day", F.lit(cfg.yesterday)).groupBy(*TARGET_KEYS).agg(
        F.avg(optineable).alias("optineable"), F.avg("ite_var_opt_competing").alias("en_bb"))


def advisor_target_summary(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per account manager: candidate listings, managed sellers, rows and share competing."""
    t = commercial_targets(src, cfg)
    return t.groupBy("sit_site_id", "asesor_id", "asesor", "tipofoco").agg(
        F.countDistinct("ite_item_id").alias("candidates"), F.countDistinct("cus_cust_id_sel").alias("sellers"),
        F.count(F.lit(1)).alias("rows"), F.avg("en_bb").alias("en_bb_avg"))


def advisor_performance(src: Sources, cfg: RunConfig) -> DataFrame:
    """31-day GMV, units and sellers credited once to each distinct manager whose stint
    covers the sale (same seller and store, sale day inside the stint); stints are
    expanded over the window's days and matched on (seller, store, day)."""
    sales = with_store(src.bids.filter(
        current_photo(cfg) & (F.col("ite_gmv_flag") == 1) & tm_sale(cfg)
        & F.col("tim_day_winning_date").between(F.lit(cfg.days_back(cfg.sales_days)), F.lit(cfg.yesterday))))
    groups = sales.groupBy("sit_site_id", "cus_cust_id_sel", "store", "tim_day_winning_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bid_quantity_ok").alias("si"), F.sum(sale_value()).alias("gmv"))
    credits = stint_days(src, cfg, cfg.days_back(cfg.sales_days), cfg.yesterday).select(
        "cus_cust_id_sel", "store", "tim_day_winning_date", "asesor_id", "asesor").distinct()
    j = groups.join(credits, ["cus_cust_id_sel", "store", "tim_day_winning_date"], "inner")
    return j.groupBy("sit_site_id", "asesor_id", "asesor").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("si").cast("bigint").alias("si"),
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"), F.countDistinct("cus_cust_id_sel").alias("sellers"))

"""Product scorecard: per active buy-box product its winner, yesterday's live supply,
31-day sales and lowest listing and competitor prices; the readiness funnel; and
the reports built on the same stages (winner price gap, supply gaps)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import current_photo, in_sites, parent_product_id, sale_value
from shelfmart.sources import Sources

SCORECARD_COLUMNS = [
    "sit_site_id", "dom_domain_id", "prd_product_id", "prd_name", "prd_parent_id", "par_name", "ite_winner_bb",
    "precio_win_bb", "ls", "ls_bb", "ll", "ll_bb", "gmv", "gmv_lc", "gmv_bb", "gmv_bb_lc", "si", "si_bb",
    "precio_vip", "precio_comp",
]
SUPPLY_GROUP = ["sit_site_id", "dom_domain_id", "prd_product_id", "prd_name", "ite_winner_bb", "precio_win_bb",
                "prd_parent_id"]


def product_supply(src: Sources, cfg: RunConfig) -> DataFrame:
    """Active buy-box products (any site) with winner, parent id and yesterday's live supply.

    Each live row counts once per matching current listing row (at least once).
    Instead of joining listings and live rows to each other, each side is
    aggregated per product first and the live sums multiplied by the listing count.
    """
    status = src.product_status.filter(F.col("status") == "active").select(
        "prd_product_id", "sit_site_id", "dom_domain_id",
        F.col("ite_item_id_winner").alias("ite_winner_bb"), F.col("ite_price_winner").alias("precio_win_bb"))
    catalog = src.catalog_products.select(
        F.col("prd_product_id").alias("_c_prd"), F.col("sit_site_id").alias("_c_site"), "prd_name",
        parent_product_id("prd_parent_id", "prd_product_id").alias("prd_parent_id"))
    base = status.join(catalog, (status["prd_product_id"] == catalog["_c_prd"])
                       & (status["sit_site_id"] == catalog["_c_site"]), "left")
    groups = base.groupBy(*SUPPLY_GROUP).agg(F.count(F.lit(1)).alias("_n_base"))
    items = src.item_photos.filter(current_photo(cfg)).groupBy(
        F.col("sit_site_id").alias("_i_site"), F.col("ctlg_prod_id").alias("_i_prd")).agg(
        F.count(F.lit(1)).alias("_n_items"))
    live = src.live_listings.filter(F.col("tim_day") == F.lit(cfg.yesterday)).groupBy(
        "sit_site_id", "ctlg_prod_id", "cus_cust_id_sel").agg(
        F.sum("livelistings").alias("_ll"), F.sum("livelistings_catalog").alias("_ll_bb"),
        F.max((F.col("livelistings_catalog") > 0).cast("int")).alias("_any_bb"))
    live = live.groupBy(F.col("sit_site_id").alias("_l_site"), F.col("ctlg_prod_id").alias("_l_prd")).agg(
        F.sum("_ll").alias("_ll"), F.sum("_ll_bb").alias("_ll_bb"), F.count("cus_cust_id_sel").alias("_ls"),
        F.count(F.when(F.col("_any_bb") == 1, F.col("cus_cust_id_sel"))).alias("_ls_bb"))
    out = groups.join(items, (groups["sit_site_id"] == items["_i_site"]) & (groups["prd_product_id"] == items["_i_prd"]),
                      "left")
    out = out.join(live, (out["sit_site_id"] == live["_l_site"]) & (out["prd_product_id"] == live["_l_prd"]), "left")
    mult = F.col("_n_base") * F.greatest(F.coalesce(F.col("_n_items"), F.lit(0)), F.lit(1))
    zero = F.lit(0).cast("bigint")
    return out.select(
        *SUPPLY_GROUP,
        F.coalesce(F.col("_ls"), zero).alias("ls"), F.coalesce(F.col("_ls_bb"), zero).alias("ls_bb"),
        F.coalesce((F.col("_ll") * mult).cast("bigint"), zero).alias("ll"),
        F.coalesce((F.col("_ll_bb") * mult).cast("bigint"), zero).alias("ll_bb"),
    )


def trailing_product_sales(src: Sources, cfg: RunConfig, supply: DataFrame | None = None) -> DataFrame:
    """31-day GMV (common and site currency) and units per product_supply key."""
    supply = supply if supply is not None else product_supply(src, cfg)
    keys = supply.groupBy("sit_site_id", "prd_product_id").agg(F.count(F.lit(1)).alias("_k"))
    bids = src.bids.filter(
        current_photo(cfg) & in_sites(cfg) & (F.col("ite_gmv_flag") == 1)
        & F.col("tim_day_winning_date").between(F.lit(cfg.days_back(cfg.sales_days)), F.lit(cfg.yesterday)))
    bb = F.col("ite_catalog_listing") == 1
    v, v_lc, q = sale_value(), sale_value("bid_site_current_price"), F.col("bid_quantity_ok")
    sums = bids.groupBy(F.col("sit_site_id").alias("_b_site"), F.col("ctlg_prod_id").alias("_b_prd")).agg(
        F.sum(v).alias("gmv"), F.sum(v_lc).alias("gmv_lc"), F.sum(F.when(bb, v)).alias("gmv_bb"),
        F.sum(F.when(bb, v_lc)).alias("gmv_bb_lc"), F.sum(q).alias("si"), F.sum(F.when(bb, q)).alias("si_bb"))
    out = keys.join(sums, (keys["sit_site_id"] == sums["_b_site"]) & (keys["prd_product_id"] == sums["_b_prd"]), "left")
    k = F.col("_k")
    return out.select(
        "sit_site_id", "prd_product_id",
        *[(F.col(c) * k).cast("decimal(38,2)").alias(c) for c in ("gmv", "gmv_lc", "gmv_bb", "gmv_bb_lc")],
        *[(F.col(c) * k).cast("bigint").alias(c) for c in ("si", "si_bb")],
    )


def price_benchmarks(src: Sources, cfg: RunConfig, supply: DataFrame | None = None) -> DataFrame:
    """Lowest price of qualifying non-catalog new listings and lowest current competitor price.

    Products without a qualifying listing give no row (and so lose their competitor
    price too). Both sides are reduced to one minimum per product before joining.
    """
    supply = supply if supply is not None else product_supply(src, cfg)
    keys = supply.select("sit_site_id", "prd_product_id").distinct()
    listings = src.item_photos.filter(
        in_sites(cfg) & current_photo(cfg) & (F.col("ite_catalog_listing") == 0) & (F.col("ite_status") == "active")
        & (F.col("ite_ll_flag") == 1) & (F.col("ite_auction_start") >= F.lit(cfg.programme_start))
        & (F.col("ite_condition") == "new"))
    vip = listings.groupBy(F.col("sit_site_id").alias("_v_site"), F.col("ctlg_prod_id").alias("_v_prd")).agg(
        F.min("ite_current_price").alias("precio_vip"))
    comp = src.competitor_prices.filter(current_photo(cfg)).groupBy(
        F.col("sit_site_id").alias("_p_site"), F.col("prd_product_id").alias("_p_prd")).agg(
        F.min("comp_item_price").alias("precio_comp"))
    out = keys.join(vip, (keys["sit_site_id"] == vip["_v_site"]) & (keys["prd_product_id"] == vip["_v_prd"]), "inner")
    out = out.join(comp, (out["sit_site_id"] == comp["_p_site"]) & (out["prd_product_id"] == comp["_p_prd"]), "left")
    return out.select("sit_site_id", "prd_product_id", "precio_vip", "precio_comp")


def supply_with_parent_name(src: Sources, supply: DataFrame) -> DataFrame:
    """Adds par_name: the catalog name of the parent id in the same site (one row per match)."""
    par = src.catalog_products.select(F.col("prd_product_id").alias("_par_prd"), F.col("sit_site_id").alias("_par_site"),
                                      F.col("prd_name").alias("par_name"))
    return supply.join(par, (supply["prd_parent_id"] == par["_par_prd"]) & (supply["sit_site_id"] == par["_par_site"]),
                       "left").drop("_par_prd", "_par_site")


def product_scorecard(src: Sources, cfg: RunConfig) -> DataFrame:
    """The scorecard: product_supply with parent name, 31-day sales and price benchmarks."""
    supply = product_supply(src, cfg)
    base = supply_with_parent_name(src, supply)
    sales = trailing_product_sales(src, cfg, supply)
    prices = price_benchmarks(src, cfg, supply)
    out = base.join(sales, ["sit_site_id", "prd_product_id"], "left").join(prices, ["sit_site_id", "prd_product_id"], "left")
    return out.select(*SCORECARD_COLUMNS)


def product_readiness_history(src: Sources, cfg: RunConfig) -> DataFrame:
    """Readiness funnel per site and domain for D-1: products, with a catalog offer, with a winner."""
    base = supply_with_parent_name(src, product_supply(src, cfg))
    offer = F.col("ll_bb") > 0
    return base.groupBy("sit_site_id", "dom_domain_id").agg(
        F.countDistinct("prd_product_id").alias("bb_ready"),
        F.countDistinct(F.when(offer, F.col("prd_product_id"))).alias("bb_with_offer"),
        F.countDistinct(F.when(offer & F.col("ite_winner_bb").isNotNull(), F.col("prd_product_id"))).alias(
            "bb_with_winner"),
    ).select(F.lit(cfg.yesterday).alias("tim_day_winning_date"), "sit_site_id", "dom_domain_id", "bb_ready",
             "bb_with_offer", "bb_with_winner")


def winner_price_gap(src: Sources, cfg: RunConfig) -> DataFrame:
    """Relative gap between the winner's price and the lowest listing and competitor prices."""
    supply = product_supply(src, cfg)
    winners = supply.filter(F.col("precio_win_bb").isNotNull()).select(
        "sit_site_id", "prd_product_id", "precio_win_bb").distinct()
    prices = price_benchmarks(src, cfg, supply).filter(F.col("precio_vip") > 0)
    out = winners.join(prices, ["sit_site_id", "prd_product_id"], "inner")
    win, vip, comp = (F.col(c).cast("double") for c in ("precio_win_bb", "precio_vip", "precio_comp"))
    return out.select(
        "sit_site_id", "prd_product_id", "precio_win_bb", "precio_vip", "precio_comp",
        ((win - vip) / vip).alias("gap_vip"),
        F.when(comp > 0, (win - comp) / comp).alias("gap_comp"),
    )


def supply_gap_products(src: Sources, cfg: RunConfig) -> DataFrame:
    """Active products that sold in the last month but had no catalog supply yesterday."""
    supply = product_supply(src, cfg)
    sales = trailing_product_sales(src, cfg, supply).filter(F.col("si") > 0)
    gaps = supply.filter(F.col("ll_bb") == 0).join(sales.select("sit_site_id", "prd_product_id", "si", "gmv"),
                                                    ["sit_site_id", "prd_product_id"], "inner")
    return gaps.groupBy("sit_site_id", "prd_product_id", "dom_domain_id", "prd_name").agg(
        F.max("ll").alias("ll"), F.max("si").alias("si"), F.max("gmv").alias("gmv"))

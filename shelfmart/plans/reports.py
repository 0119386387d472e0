"""Sales reports over the sale-line history: domain history, weekly and month-to-date
rollups, concentration, top products, skew monitors, first catalog sales, catalog
coverage and per-seller daily scorecards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import TOTAL_MONEY, current_photo, in_sites, product_key, sale_value, tm_sale, week_start
from shelfmart.operators.ranking import ratio, top_k_with_ties
from shelfmart.sources import Sources


def counted_sales(src: Sources, cfg: RunConfig) -> DataFrame:
    """Current snapshot, counted sale lines."""
    return src.bids.filter(current_photo(cfg) & (F.col("ite_gmv_flag") == 1))


def month_sales(src: Sources, cfg: RunConfig, tm_only: bool = False) -> DataFrame:
    df = counted_sales(src, cfg).filter(
        F.col("tim_day_winning_date").between(F.lit(cfg.days_back(cfg.sales_days)), F.lit(cfg.yesterday)))
    return df.filter(tm_sale(cfg)) if tm_only else df


def domain_sales_history(src: Sources, cfg: RunConfig) -> DataFrame:
    """Daily counted sales per site and domain: lines, units, GMV, buy-box GMV, sellers."""
    s = counted_sales(src, cfg)
    bb = F.col("ite_catalog_listing") == 1
    per_seller = s.groupBy("tim_day_winning_date", "sit_site_id", "dom_domain_id", "cus_cust_id_sel").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bid_quantity_ok").alias("si"), F.sum(sale_value()).alias("gmv"),
        F.sum(F.when(bb, sale_value())).alias("gmv_bb"), F.max(bb.cast("int")).alias("_any_bb"))
    return per_seller.groupBy("tim_day_winning_date", "sit_site_id", "dom_domain_id").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("si").cast("bigint").alias("si"),
        F.sum("gmv").cast(TOTAL_MONEY).alias("gmv"), F.sum("gmv_bb").cast(TOTAL_MONEY).alias("gmv_bb"),
        F.count("cus_cust_id_sel").alias("sellers"),
        F.count(F.when(F.col("_any_bb") == 1, F.col("cus_cust_id_sel"))).alias("sellers_bb"))


def weekly_sales_rollup(src: Sources, cfg: RunConfig) -> DataFrame:
    """Weekly lines, units and GMV at the week, week-site and week-site-domain levels.

    The domain level is aggregated from the sale lines once; the coarser levels are
    rolled up from that small result, so each level sums exactly to the one above.
    """
    s = counted_sales(src, cfg).filter(tm_sale(cfg)).withColumn("week", week_start("tim_day_winning_date"))
    dom = s.groupBy("week", "sit_site_id", "dom_domain_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bid_quantity_ok").alias("si"), F.sum(sale_value()).alias("gmv"))
    rolled = dom.rollup("week", "sit_site_id", "dom_domain_id").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("si").cast("bigint").alias("si"),
        F.sum("gmv").cast(TOTAL_MONEY).alias("gmv"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "domain").when(F.col("_gid") == 1, "site").when(F.col("_gid") == 3, "week"))
    return rolled.withColumn("level", level).filter(F.col("level").isNotNull()).select(
        "level", "week", "sit_site_id", "dom_domain_id", "lines", "si", "gmv")


def month_to_date_gmv(src: Sources, cfg: RunConfig) -> DataFrame:
    """Daily GMV per site with its running month-to-date total (window rows are days)."""
    s = counted_sales(src, cfg).filter(tm_sale(cfg))
    daily = s.groupBy("sit_site_id", "tim_day_winning_date").agg(F.sum(sale_value()).alias("gmv_day"))
    w = Window.partitionBy("sit_site_id", F.trunc("tim_day_winning_date", "month")).orderBy(
        "tim_day_winning_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("sit_site_id", "tim_day_winning_date", F.col("gmv_day").cast(TOTAL_MONEY).alias("gmv_day"),
                        F.sum("gmv_day").over(w).cast(TOTAL_MONEY).alias("gmv_mtd"))


def top_products_by_gmv(src: Sources, cfg: RunConfig, k: int = 20) -> DataFrame:
    """The k catalog products with the most 31-day GMV per site, ties at the boundary kept."""
    s = month_sales(src, cfg).filter(F.col("ctlg_prod_id").isNotNull())
    per_seller = s.groupBy("sit_site_id", "ctlg_prod_id", "cus_cust_id_sel").agg(
        F.sum(sale_value()).alias("gmv"), F.sum("bid_quantity_ok").alias("si"))
    prods = per_seller.groupBy("sit_site_id", "ctlg_prod_id").agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(TOTAL_MONEY).alias("gmv"), F.sum("si").cast("bigint").alias("si"),
        F.count("cus_cust_id_sel").alias("sellers"))
    top = top_k_with_ties(prods, ["sit_site_id"], "gmv", k, id_cols=["ctlg_prod_id"])
    return top.select("sit_site_id", "ctlg_prod_id", "gmv", "si", "sellers", F.col("rank").cast("int").alias("rank"))


def seller_concentration_top10(src: Sources, cfg: RunConfig, k: int = 10) -> DataFrame:
    """Share of a month's GMV held by the k largest sellers per site and domain (ties included)."""
    s = month_sales(src, cfg, tm_only=True)
    sellers = s.groupBy("sit_site_id", "dom_domain_id", "cus_cust_id_sel").agg(
        F.coalesce(F.sum(sale_value()), F.lit(0)).cast(TOTAL_MONEY).alias("gmv"))
    totals = sellers.groupBy("sit_site_id", "dom_domain_id").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("gmv").cast(TOTAL_MONEY).alias("gmv"))
    top = top_k_with_ties(sellers, ["sit_site_id", "dom_domain_id"], "gmv", k, id_cols=["cus_cust_id_sel"])
    top_sum = top.groupBy("sit_site_id", "dom_domain_id").agg(F.sum("gmv").cast(TOTAL_MONEY).alias("top10_gmv"))
    out = totals.join(top_sum, [totals["sit_site_id"].eqNullSafe(top_sum["sit_site_id"]),
                                totals["dom_domain_id"].eqNullSafe(top_sum["dom_domain_id"])], "left")
    return out.select(totals["sit_site_id"], totals["dom_domain_id"], "sellers", totals["gmv"], "top10_gmv",
                      ratio(F.col("top10_gmv"), totals["gmv"]).alias("top10_share"))


def top_seller_daily_share(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per day and site: units of the largest seller, how many tie for it, and its share."""
    units = counted_sales(src, cfg).groupBy("tim_day_winning_date", "sit_site_id", "cus_cust_id_sel").agg(
        F.sum("bid_quantity_ok").alias("units"))
    day = units.groupBy("tim_day_winning_date", "sit_site_id").agg(
        F.max("units").alias("top_units"), F.sum("units").alias("total_units"))
    tops = units.join(day, ["tim_day_winning_date", "sit_site_id"]).filter(F.col("units") == F.col("top_units")).groupBy(
        "tim_day_winning_date", "sit_site_id").agg(F.count(F.lit(1)).alias("top_sellers"))
    out = day.join(tops, ["tim_day_winning_date", "sit_site_id"], "left")
    return out.select("tim_day_winning_date", "sit_site_id", F.col("top_units").cast("bigint").alias("top_units"),
                      F.coalesce(F.col("top_sellers"), F.lit(0)).cast("bigint").alias("top_sellers"),
                      F.col("total_units").cast("bigint").alias("total_units"),
                      ratio(F.col("top_units"), F.col("total_units")).alias("top_share"))


def seller_first_catalog_sale(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per seller and site: first counted sale, first buy-box sale and the days between."""
    s = counted_sales(src, cfg)
    out = s.groupBy("cus_cust_id_sel", "sit_site_id").agg(
        F.min("tim_day_winning_date").alias("first_sale"),
        F.min(F.when(F.col("ite_catalog_listing") == 1, F.col("tim_day_winning_date"))).alias("first_bb_sale"))
    return out.withColumn("days_to_bb", F.datediff("first_bb_sale", "first_sale"))


def catalog_coverage(src: Sources, cfg: RunConfig) -> DataFrame:
    """Share of a month's GMV whose product string resolves to a catalog product of the same site."""
    s = month_sales(src, cfg)
    keys = src.catalog_products.select(product_key().alias("_k_key"), F.col("sit_site_id").alias("_k_site")).distinct()
    j = s.join(keys, (s["ite_catalog_product_id_str"] == keys["_k_key"]) & (s["sit_site_id"] == keys["_k_site"]), "left")
    matched = F.col("_k_key").isNotNull()
    out = j.groupBy("sit_site_id", "dom_domain_id").agg(
        F.sum(sale_value()).cast(TOTAL_MONEY).alias("gmv"),
        F.coalesce(F.sum(F.when(matched, sale_value())), F.lit(0)).cast(TOTAL_MONEY).alias("matched_gmv"))
    return out.withColumn("coverage", ratio(F.col("matched_gmv"), F.col("gmv")))


def seller_daily_scorecard(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per seller and day over a month: lines, orders, units, GMV and orders with each case type."""
    s = month_sales(src, cfg, tm_only=True)
    bb = F.col("ite_catalog_listing") == 1
    per_order = s.groupBy("tim_day_winning_date", "sit_site_id", "cus_cust_id_sel", "ord_order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bid_quantity_ok").alias("si"), F.sum(sale_value()).alias("gmv"),
        F.sum(F.when(bb, sale_value())).alias("gmv_bb"))
    cases = src.order_cases.groupBy(F.col("ord_order_id").alias("_o"), F.col("sit_site_id").alias("_s")).agg(
        *[F.max((F.col("case_type") == t).cast("int")).alias(f"_{t}") for t in ("cancellation", "support", "claim")])
    j = per_order.join(cases, (per_order["ord_order_id"] == cases["_o"]) & (per_order["sit_site_id"] == cases["_s"]),
                       "left")
    order = F.col("ord_order_id")
    return j.groupBy("tim_day_winning_date", "sit_site_id", "cus_cust_id_sel").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(order).alias("orders"),
        F.sum("si").cast("bigint").alias("si"), F.sum("gmv").cast(TOTAL_MONEY).alias("gmv"),
        F.sum("gmv_bb").cast(TOTAL_MONEY).alias("gmv_bb"),
        F.count(F.when(F.col("_cancellation") == 1, order)).alias("cancelled_orders"),
        F.count(F.when(F.col("_support") == 1, order)).alias("support_orders"),
        F.count(F.when(F.col("_claim") == 1, order)).alias("claim_orders"))


def claim_reason_mix(src: Sources, cfg: RunConfig) -> DataFrame:
    """Ninety-day claims per site and reason, claimed orders and share of the site's claims."""
    c = src.order_cases.filter((F.col("case_type") == "claim") & F.to_date("case_created_dttm").between(
        F.lit(cfg.days_back(cfg.restate_days)), F.lit(cfg.yesterday)))
    per = c.groupBy("sit_site_id", "cla_reason_detail").agg(
        F.count(F.lit(1)).alias("claims"), F.countDistinct("ord_order_id").alias("orders"))
    site = per.groupBy(F.col("sit_site_id").alias("_site")).agg(F.sum("claims").alias("_site_claims"))
    out = per.join(site, per["sit_site_id"] == site["_site"], "left")
    return out.select("sit_site_id", "cla_reason_detail", "claims", "orders",
                      ratio(F.col("claims"), F.col("_site_claims")).alias("share"))


def gmv_change_drivers(src: Sources, cfg: RunConfig) -> DataFrame:
    """What made a domain's weekly GMV differ from the week before, for all whole weeks of the stored history.

    Products sold in both weeks split their change into units (at the old price) and price; those that
    started or stopped selling, and lines without a product, are apart. The five parts add up to the change.
    """
    sold = src.bids.filter(
        current_photo(cfg) & (F.col("ite_gmv_flag") == 1) & tm_sale(cfg) & in_sites(cfg) & (F.col("bid_quantity_ok") > 0)
        & F.col("bid_base_current_price").isNotNull() & F.col("tim_day_winning_date").between(F.lit(cfg.history_start), F.lit(cfg.yesterday)))
    product = ["week", "sit_site_id", "dom_domain_id", "ctlg_prod_id"]
    weekly = sold.withColumn("week", week_start("tim_day_winning_date")).groupBy(*product).agg(
        F.sum("bid_quantity_ok").alias("u"), F.sum(sale_value()).cast(TOTAL_MONEY).alias("v"))
    before = weekly.select(F.date_add("week", 7).alias("week"), *product[1:], F.col("u").alias("u0"), F.col("v").alias("v0"))
    pairs = weekly.unionByName(before, allowMissingColumns=True).filter(
        (F.date_sub("week", 7) >= F.lit(cfg.history_start)) & (F.date_add("week", 6) <= F.lit(cfg.yesterday))).groupBy(*product).agg(
        *[F.sum(c).alias(c) for c in ("u", "v", "u0", "v0")])
    known, u, v, u0, v0 = F.col("ctlg_prod_id").isNotNull(), *map(F.col, ("u", "v", "u0", "v0"))
    both = known & u.isNotNull() & u0.isNotNull()
    at_old_price = v0.cast("double") * u / u0

    def total(value: Column, name: str, kind=TOTAL_MONEY) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)

    zero = F.lit(0).cast(TOTAL_MONEY)
    return pairs.groupBy(*product[:3]).agg(
        total(v, "gmv"), total(v0, "gmv_prev"), total(F.when(both, at_old_price - v0.cast("double")), "units_effect", "double"),
        total(F.when(both, v.cast("double") - at_old_price), "price_effect", "double"),
        total(F.when(known & u0.isNull(), v), "started"), total(F.when(known & u.isNull(), -v0), "stopped"),
        total(F.when(~known, F.coalesce(v, zero) - F.coalesce(v0, zero)), "no_product"))

"""How far repeated keys inflate the GMV of the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import TOTAL_MONEY, current_photo, in_sites, sale_value
from shelfmart.plans import cancellations, product_kpis, scorecard
from shelfmart.plans.scope import keep_active_domains
from shelfmart.sources import Sources


def mart_fanout_audit(src: Sources, cfg: RunConfig) -> DataFrame:
    """GMV of three marts per site against the sale lines that reach them, each counted once.

    A mart repeats a line for every match of a repeated key; inflation tells by how much.
    """
    def lines(days: int) -> DataFrame:
        return src.bids.filter(current_photo(cfg) & in_sites(cfg) & (F.col("ite_gmv_flag") == 1) & F.col(
            "tim_day_winning_date").between(F.lit(cfg.days_back(days)), F.lit(cfg.yesterday)))

    products = src.product_status.filter("status = 'active'").select("sit_site_id", F.col("prd_product_id").alias("ctlg_prod_id"))
    audited = {
        "cancellations_and_cases": (
            cancellations.cancellations_and_cases(src, cfg), "gmv_domains_active",
            keep_active_domains(cancellations.recent_tm_sales(src, cfg, cfg.restate_days), src), sale_value("bid_current_price")),
        "product_daily_kpis": (product_kpis.product_daily_kpis(src, cfg), "gmv_site", lines(1), sale_value()),
        "product_scorecard": (scorecard.product_scorecard(src, cfg), "gmv",
                              lines(cfg.sales_days).join(products, ["sit_site_id", "ctlg_prod_id"], "left_semi"), sale_value()),
    }

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_MONEY).alias(name)

    found = None
    for name, (mart, column, sales, value) in audited.items():
        stored = mart.groupBy("sit_site_id").agg(total(F.col(column), "mart_gmv"))
        once = sales.groupBy("sit_site_id").agg(total(value, "sales_gmv"))
        rows = stored.join(once, "sit_site_id", "left").select(
            F.lit(name).alias("mart"), "sit_site_id", "mart_gmv", F.coalesce("sales_gmv", F.lit(0)).cast(TOTAL_MONEY).alias("sales_gmv"))
        found = rows if found is None else found.unionByName(rows)
    inflation = F.when(F.col("sales_gmv") != 0, F.col("mart_gmv").cast("double") / F.col("sales_gmv").cast("double"))
    return found.withColumn("inflation", inflation)

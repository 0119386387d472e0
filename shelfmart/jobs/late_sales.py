"""Sale lines that arrive after the nightly run of their day, brought into the stored marts of sales."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import TOTAL_MONEY, current_photo
from shelfmart.jobs.fs import Lease, read_text, write_text
from shelfmart.jobs.refresh import lease_path, mart_path
from shelfmart.plans import adoption, product_kpis
from shelfmart.session import shared_dir
from shelfmart.sinks import read_table, replace_days
from shelfmart.sources import Sources

#: The marts that nightly runs store for one day of sales: how they are computed, their day and their GMV.
SALES_MARTS = {
    "product_daily_kpis": (product_kpis.product_kpis_for_days, "tim_day", "gmv_site"),
    "sales_adoption": (adoption.sales_adoption_for_days, "tim_day_winning_date", "gmv_ts"),
}


def in_time() -> Column:
    """The sale line was loaded by the day after its sale, when the nightly run stores that day."""
    return F.coalesce(F.to_date("aud_ins_dttm") <= F.date_add("tim_day_winning_date", 1), F.lit(False))


def _late_lines(src: Sources, cfg: RunConfig) -> dict[str, str]:
    """What arrived late for each day of the stored history: the number of lines and a checksum."""
    late = src.bids.filter(current_photo(cfg) & (F.col("ite_gmv_flag") == 1) & ~in_time() & F.col("tim_day_winning_date").between(
        F.lit(cfg.history_start), F.lit(cfg.yesterday)))
    line = F.xxhash64(*[F.col(c) for c in src.bids.columns]).cast("decimal(38,0)")
    days = late.groupBy("tim_day_winning_date").agg(F.count(F.lit(1)).alias("lines"), F.sum(line).alias("checksum"))
    return {str(r["tim_day_winning_date"]): f"{r['lines']}:{r['checksum']}" for r in days.collect()}


def _stored_gmv(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    found = None
    for mart, (_, day, gmv) in SALES_MARTS.items():
        rows = read_table(spark, mart_path(warehouse, mart)).groupBy(F.lit(mart).alias("mart"), F.col(day).alias("tim_day"), "sit_site_id").agg(
            F.coalesce(F.sum(gmv), F.lit(0)).cast(TOTAL_MONEY).alias(name))
        found = rows if found is None else found.unionByName(rows)
    return found


def catch_up_late_sales(spark: SparkSession, root: str, warehouse: str, cfg: RunConfig | None = None) -> DataFrame:
    """Recompute the stored days whose late sale lines they don't hold yet.

    Returns the GMV before and after per mart, day and site. What was late on each day is
    recorded once its mart holds it: a second run finds nothing to do, and a run after a stop
    replaces the days that the stopped one hadn't recorded. The order counters of replaced
    product days are empty until the next nightly run restates them.
    """
    cfg = cfg or RunConfig()
    src = Sources(spark, root)
    shared_dir(spark)  # checkpoints need it
    before = _stored_gmv(spark, warehouse, "gmv_before").checkpoint()
    late = _late_lines(src, cfg)
    for mart, (compute, day_col, _) in SALES_MARTS.items():
        record = os.path.join(warehouse, "_late_sales", f"{mart}.json")
        with Lease(spark, lease_path(warehouse, mart)):
            text = read_text(spark, record) or ""
            held = json.loads(text) if text.endswith("\n") else {}  # a half-written record counts as none
            days = sorted(dt.date.fromisoformat(d) for d, lines in late.items() if held.get(d) != lines)
            if days:
                replace_days(compute(src, cfg, days[0], days[-1]), mart_path(warehouse, mart), day_col, days)
                write_text(spark, record, json.dumps(held | late) + "\n")
    key = ["mart", "tim_day", "sit_site_id"]
    return _stored_gmv(spark, warehouse, "gmv_after").join(before, key, "left").select(
        *key, F.coalesce("gmv_before", F.lit(0)).cast(TOTAL_MONEY).alias("gmv_before"), "gmv_after")

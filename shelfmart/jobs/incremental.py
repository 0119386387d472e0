"""Incremental maintenance of sale-line tables: the latest version of every line
merged batch by batch, and restatement of only the sale days late lines touch."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import TOTAL_MONEY, current_photo, sale_value, tm_sale
from shelfmart.jobs.fs import exists, read_text, write_text
from shelfmart.sinks import finish_update, read_table, replace_days, update_days
from shelfmart.sources import Sources

LATEST_COLUMNS = ["bid_id", "tim_day_winning_date", "sit_site_id", "ite_item_id", "ord_order_id", "cus_cust_id_sel",
                  "photo_id", "ite_gmv_flag", "mkt_marketplace_id", "bid_quantity_ok", "bid_base_current_price",
                  "aud_ins_dttm"]

SITE_SALES = ["tim_day_winning_date", "sit_site_id", "lines", "si", "gmv"]


def latest_versions(df: DataFrame, current_photo_label: str = "TODATE") -> DataFrame:
    """One row per bid_id: latest load time, then the current snapshot, then the greatest snapshot
    label; remaining ties are broken on the other columns so the choice is repeatable.

    The window partitions by bid_id, whose rows are the few delivered versions of one line.
    """
    order = [F.col("aud_ins_dttm").desc_nulls_last(), (F.col("photo_id") == current_photo_label).desc_nulls_last(),
             F.col("photo_id").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in ("bid_id", "aud_ins_dttm", "photo_id")]
    w = Window.partitionBy("bid_id").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_latest(spark: SparkSession, batch: DataFrame, table: str, staging_root: str) -> None:
    """Merge one batch into the day-partitioned latest-version table.

    Read back and rewritten are the sale days of the batch and those that hold earlier
    versions of its lines, so a line whose sale day moved leaves its old partition.
    """
    day = "tim_day_winning_date"
    batch = batch.select(*LATEST_COLUMNS)
    touched, merged = batch.select(day), batch
    stored = read_table(spark, table, LATEST_COLUMNS) if exists(spark, table) else None
    if stored is not None:
        ids = batch.select(F.col("bid_id").alias("_id"))
        touched = touched.union(stored.join(ids, stored["bid_id"].eqNullSafe(ids["_id"]), "left_semi").select(day))
    days = [r[0] for r in touched.distinct().collect()]
    if not days:
        return
    if stored is not None:
        in_days = F.col(day).isin([d for d in days if d is not None])
        merged = stored.filter(in_days | F.col(day).isNull() if None in days else in_days).unionByName(batch)
    update_days(latest_versions(merged), table, day, staging_root, days)


def run_current_bids_upsert(spark: SparkSession, bids: DataFrame, table: str, state_dir: str,
                            batch_unit: str = "month") -> list[str]:
    """Merge bids batch by batch in load-time order, resuming after the last merged batch.

    Batches are the load-time ``batch_unit`` periods (``date_trunc`` units); lines without a
    load time come first. Each merged batch is recorded with its row count and a checksum of
    its rows: a rerun skips it, unless later deliveries added lines to its period.
    """
    staging = os.path.join(state_dir, "staging")
    finish_update(spark, staging)
    loaded = F.col("aud_ins_dttm")
    checksum = F.sum(F.xxhash64(*[F.col(c).cast("string") for c in LATEST_COLUMNS]).cast("decimal(38,0)"))
    batches = bids.groupBy(F.date_trunc(batch_unit, loaded).alias("period")).agg(
        F.min(loaded).alias("first"), F.max(loaded).alias("last"), F.count(F.lit(1)).alias("rows"),
        checksum.alias("checksum")).orderBy("period").collect()
    done = []
    for b in batches:
        name = f"{b.period:%Y-%m-%dT%H%M%S}" if b.period else "no-load-time"
        marker = os.path.join(state_dir, "merged", f"{name}.json")
        record = json.dumps({"batch": name, "rows": b.rows, "checksum": str(b.checksum)})
        if read_text(spark, marker) != record:
            inside = loaded.between(*[F.lit(str(t)).cast("timestamp_ntz") for t in (b.first, b.last)])
            merge_latest(spark, bids.filter(inside if b.period else loaded.isNull()), table, staging)
            write_text(spark, marker, record)
        done.append(name)
    return done


def affected_sale_days(src: Sources, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Sale days of lines loaded in (t0, t1]."""
    b = src.bids
    return b.filter((F.col("aud_ins_dttm") > F.lit(t0)) & (F.col("aud_ins_dttm") <= F.lit(t1))).select(
        "tim_day_winning_date").distinct()


def last_loads(cfg: RunConfig) -> tuple[dt.datetime, dt.datetime]:
    """The week of loads before the run date, as (after, up to)."""
    end = dt.datetime.combine(cfg.run_date, dt.time())
    return end - dt.timedelta(days=7), end


def daily_site_sales_restatement(src: Sources, cfg: RunConfig, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Daily lines, units and GMV per site for only the sale days touched by loads in (t0, t1]."""
    days = affected_sale_days(src, t0, t1)
    b = src.bids.filter((F.col("aud_ins_dttm") <= F.lit(t1)) & current_photo(cfg) & (F.col("ite_gmv_flag") == 1)
                        & tm_sale(cfg))
    b = b.join(days, "tim_day_winning_date", "left_semi")
    return b.groupBy("tim_day_winning_date", "sit_site_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bid_quantity_ok").cast("bigint").alias("si"),
        F.sum(sale_value()).cast(TOTAL_MONEY).alias("gmv"))


def run_daily_site_sales_restatement(spark: SparkSession, root: str, table: str, cfg: RunConfig | None = None,
                                     t0: dt.datetime | None = None, t1: dt.datetime | None = None) -> list[dt.date]:
    """Replace only the affected day partitions of the stored daily site table, and return these days.

    The loads are those of the week before the run date, unless other cut-offs are given.
    """
    src = Sources(spark, root)
    cfg = cfg or RunConfig()
    after, upto = last_loads(cfg)
    t0, t1 = t0 or after, t1 or upto
    days = sorted(r[0] for r in affected_sale_days(src, t0, t1).filter("tim_day_winning_date is not null").collect())
    replace_days(daily_site_sales_restatement(src, cfg, t0, t1), table, "tim_day_winning_date", days)
    return days

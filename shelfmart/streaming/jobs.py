"""Streaming jobs over delivered files: daily site GMV with late lines, dropping
re-delivered sale lines, the latest state of every order, and daily case counts.

Every job reads a folder of delivered Parquet files with the declared schema,
keeps its progress in ``checkpoint`` (so a restart resumes without double
counting), and writes a stored table. ``trigger_once`` processes what has been
delivered and stops, the way a scheduled catch-up run works; without it the
query keeps running. Stored tables are upserted from ``foreachBatch`` by
overwriting only the partitions a micro-batch touches, which makes a replayed
micro-batch harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.functions import TOTAL_MONEY, sale_value
from shelfmart.jobs.fs import exists
from shelfmart.sinks import finish_update, read_table, update_days
from shelfmart.sources.schemas import BIDS, ORDER_CASES, PURCHASE_ORDERS

# Sale lines may arrive this long after their sale day and must still count.
LATE_LINES = "32 days"
# Re-delivered copies arrive together; keys older than this (in load time) are forgotten.
DEDUP_HORIZON = "31 days"
# Totals by day and site are stored by so many tasks.
TOTALS_TASKS = 8


def read_delivered(spark: SparkSession, path: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_query(writer, trigger_once: bool):
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def _upsert_by_day(batch: DataFrame, table: str, day_col: str, keys: list[str], staging: str,
                   keep_latest: str | None = None) -> None:
    """Replace the rows of ``keys`` present in ``batch`` inside the touched day partitions."""
    spark = batch.sparkSession
    finish_update(spark, staging)
    batch = batch.persist()
    days = [r[0] for r in batch.select(day_col).distinct().coalesce(1).collect()]
    if not days:
        batch.unpersist()
        return
    merged = batch
    if exists(spark, table):
        stored = read_table(spark, table, batch.columns).filter(F.col(day_col).isin(days))
        if keep_latest is None:
            stored = stored.join(batch.select(*keys), keys, "left_anti")
        merged = stored.unionByName(batch)
    if keep_latest is not None:
        w = Window.partitionBy(*keys).orderBy(F.col(keep_latest).desc())
        merged = merged.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    update_days(merged, table, day_col, staging)
    batch.unpersist()


def stream_site_gmv(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1,
                    trigger_once: bool = True):
    """Running daily lines, units and GMV per site of current, counted core-marketplace lines.

    State is kept per (sale day, site) until the watermark passes the day plus the
    lateness allowance; each micro-batch upserts the changed day-site totals.
    """
    s = read_delivered(spark, landing, BIDS, files_per_batch).filter(
        (F.col("photo_id") == "TODATE") & (F.col("ite_gmv_flag") == 1) & (F.col("mkt_marketplace_id") == "TM"))
    agg = (s.withColumn("_event", F.col("tim_day_winning_date").cast("timestamp"))
           .withWatermark("_event", LATE_LINES)
           .groupBy("_event", "sit_site_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("bid_quantity_ok").cast("bigint").alias("si"),
                F.sum(sale_value()).cast(TOTAL_MONEY).alias("gmv")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.to_date("_event").alias("tim_day_winning_date"), "sit_site_id", "lines", "si", "gmv")
        # A few totals from all tasks that keep state: each step of the upsert would start as many tasks again.
        rows = rows.repartition(TOTALS_TASKS, "tim_day_winning_date")
        _upsert_by_day(rows, table, "tim_day_winning_date", ["tim_day_winning_date", "sit_site_id"],
                       os.path.join(checkpoint, "_staging"))

    w = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return run_query(w, trigger_once)


def stream_bids_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 1,
                      trigger_once: bool = True):
    """Append each distinct sale-line row once; the dedup state expires after the horizon.

    The state keeps a line's id, its load time and a hash of the whole row, a small part of the row's size.
    """
    s = read_delivered(spark, landing, BIDS, files_per_batch)
    cols = [f.name for f in BIDS.fields]
    # The hash skips nulls, so it is told where they are.
    row_hash = F.xxhash64(*[x for c in cols for x in (F.col(c).isNull(), F.col(c))])
    d = (s.withColumns({"_load_ts": F.col("aud_ins_dttm").cast("timestamp"), "_row": row_hash})
         .withWatermark("_load_ts", DEDUP_HORIZON)
         .dropDuplicatesWithinWatermark(["bid_id", "aud_ins_dttm", "_row"]).select(*cols))
    w = d.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return run_query(w, trigger_once)


def stream_order_latest(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1,
                        trigger_once: bool = True):
    """Latest state of every order, upserted into a table partitioned by order creation day."""
    s = read_delivered(spark, landing, PURCHASE_ORDERS, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "odr_order_id", "sit_site_id", "odr_created_dt", "odr_status_id", "odr_cancel_cause_id", "odr_last_updated",
            F.coalesce(F.size("payments"), F.lit(0)).cast("int").alias("payments"),
            F.size(F.filter("payments", lambda p: p["pay_status_id"] == "approved")).cast("int").alias("approved"))
        _upsert_by_day(rows, table, "odr_created_dt", ["odr_order_id"], os.path.join(checkpoint, "_staging"),
                       keep_latest="odr_last_updated")

    w = s.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return run_query(w, trigger_once)


def stream_case_counts(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1,
                       trigger_once: bool = True):
    """Cases per (case day, site, type, order), kept as running state and upserted by day.

    The reported counts (cases, distinct orders) are read from the stored table with
    :func:`case_counts_from_table`, since distinct counts are not incremental.
    """
    s = read_delivered(spark, landing, ORDER_CASES, files_per_batch)
    agg = (s.withColumn("_event", F.col("case_created_dttm").cast("timestamp"))
           .withWatermark("_event", DEDUP_HORIZON)
           .groupBy(F.window("_event", "1 day").alias("_w"), "sit_site_id", "case_type", "ord_order_id")
           .agg(F.count(F.lit(1)).alias("cases")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.to_date(F.col("_w.start")).alias("case_day"), "sit_site_id", "case_type", "ord_order_id",
                            "cases")
        _upsert_by_day(rows, table, "case_day", ["case_day", "sit_site_id", "case_type", "ord_order_id"],
                       os.path.join(checkpoint, "_staging"))

    w = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return run_query(w, trigger_once)


def case_counts_from_table(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table)
    return t.groupBy("case_day", "sit_site_id", "case_type").agg(
        F.sum("cases").cast("bigint").alias("cases"), F.count("ord_order_id").alias("orders"))

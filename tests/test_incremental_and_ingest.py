"""Latest-version merges do not depend on batching; ingestion quarantines bad rows."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfmart.jobs.incremental import LATEST_COLUMNS, latest_versions, run_current_bids_upsert
from shelfmart.sinks import read_table
from shelfmart.sources import Sources

from tests.compare import rows_of_spark
from tests.tables import write_tables


def test_upsert_is_independent_of_batching_and_rerun(spark, sf0001, scratch):
    bids = Sources(spark, sf0001).bids
    monthly, weekly = os.path.join(scratch, "m"), os.path.join(scratch, "w")
    run_current_bids_upsert(spark, bids, monthly, os.path.join(scratch, "ms"), "month")
    run_current_bids_upsert(spark, bids, weekly, os.path.join(scratch, "ws"), "quarter")
    a = rows_of_spark(read_table(spark, monthly, LATEST_COLUMNS))
    b = rows_of_spark(read_table(spark, weekly, LATEST_COLUMNS))
    whole = rows_of_spark(latest_versions(bids.select(*LATEST_COLUMNS)).select(*LATEST_COLUMNS))
    assert a == b == whole
    assert sum(a.values()) == bids.select("bid_id").distinct().count()
    run_current_bids_upsert(spark, bids, monthly, os.path.join(scratch, "ms"), "month")
    assert rows_of_spark(read_table(spark, monthly, LATEST_COLUMNS)) == a


def _bid(**kw):
    base = dict(bid_id=1, tim_day_winning_date=dt.date(2020, 1, 5), sit_site_id="MLB", ite_item_id=10,
                ord_order_id=100, cus_cust_id_sel=7, photo_id="TODATE", bid_quantity_ok=1, ite_gmv_flag=1,
                ite_catalog_listing=0, aud_ins_dttm=dt.datetime(2020, 1, 6, 3, 0))
    base.update(kw)
    return base


def _stored_lines(spark, scratch, folder, deliveries):
    table, state = os.path.join(scratch, "t"), os.path.join(scratch, "s")
    for i, _ in enumerate(deliveries):
        so_far = [row for rows in deliveries[:i + 1] for row in rows]
        root = write_tables(spark, os.path.join(scratch, f"{folder}{i}"), {"bids": so_far})
        run_current_bids_upsert(spark, Sources(spark, root).bids, table, state)
    return sorted((r.bid_id, r.tim_day_winning_date and r.tim_day_winning_date.day, r.bid_quantity_ok)
                  for r in read_table(spark, table, LATEST_COLUMNS).collect())


def test_upsert_takes_later_lines_of_a_merged_month_and_moves_lines_between_days(spark, scratch):
    first = [_bid(bid_id=1), _bid(bid_id=4, tim_day_winning_date=None), _bid(bid_id=5, aud_ins_dttm=None)]
    second = [_bid(bid_id=2), _bid(bid_id=4, aud_ins_dttm=dt.datetime(2020, 1, 7))]
    third = [_bid(bid_id=1, tim_day_winning_date=dt.date(2020, 1, 6), bid_quantity_ok=9, aud_ins_dttm=dt.datetime(2020, 2, 1))]
    assert _stored_lines(spark, scratch, "d", [first, second, third]) == [(1, 6, 9), (2, 5, 1), (4, 5, 1), (5, 5, 1)]


def test_a_stop_inside_the_overwrite_is_completed_by_the_next_run(spark, scratch, monkeypatch):
    from shelfmart.sinks import tables
    table, staging = os.path.join(scratch, "t"), os.path.join(scratch, "staging")
    old = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (2, dt.date(2020, 1, 2))], "v int, day date")
    old.write.partitionBy("day").parquet(table)

    def stop(*_):
        shutil.rmtree(os.path.join(table, "day=2020-01-01"))  # the state between removing and renaming a partition
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "finish_update", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.update_days(spark.read.parquet(table).withColumn("v", F.col("v") + 10).filter("v = 11"), table, "day", staging)
    tables.finish_update(spark, staging)
    tables.finish_update(spark, staging)
    assert sorted(r.v for r in spark.read.parquet(table).collect()) == [2, 11]


def test_restatement_replaces_only_days_of_new_loads(spark, sf0001, scratch):
    from shelfmart.jobs.incremental import SITE_SALES, affected_sale_days, run_daily_site_sales_restatement

    def stored(path):
        return read_table(spark, path, SITE_SALES)

    table = os.path.join(scratch, "sales")
    first = run_daily_site_sales_restatement(spark, sf0001, table, t0=dt.datetime(2019, 1, 1), t1=dt.datetime(2020, 1, 25))
    before = {tuple(r) for r in stored(table).collect()}
    days = run_daily_site_sales_restatement(spark, sf0001, table)
    after = {tuple(r) for r in stored(table).collect()}
    assert set(first) - set(days) and {r for r in before if r[0] not in days} == {r for r in after if r[0] not in days}
    assert days == sorted(r[0] for r in affected_sale_days(Sources(spark, sf0001), dt.datetime(2020, 1, 25), dt.datetime(2020, 2, 1)).collect())
    every = os.path.join(scratch, "every")
    run_daily_site_sales_restatement(spark, sf0001, every, t0=dt.datetime(2019, 1, 1))
    assert after == {tuple(r) for r in stored(every).collect()}
    assert run_daily_site_sales_restatement(spark, sf0001, table) == days
    assert after == {tuple(r) for r in stored(table).collect()}

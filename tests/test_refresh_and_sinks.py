"""Repeatable writes: day replacement, emptied days, in-place updates and the nightly refresh."""

import datetime as dt
import os

from pyspark.sql import functions as F
from shelfmart.jobs.exports import write_orders_and_payments
from shelfmart.sinks import read_table, replace_days, update_days, write_clustered

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)


def test_replace_days_empties_missing_days_and_keeps_others(spark, scratch):
    path = os.path.join(scratch, "mart")
    df = spark.createDataFrame([(D1, "a", 1), (D2, "b", 2), (D3, "c", 3)], "day date, k string, v int")
    replace_days(df, path, "day", [D1, D2, D3])
    # Replace day 2 with nothing, day 1 with new rows; day 3 is not named and stays.
    new = spark.createDataFrame([(D1, "z", 9)], "day date, k string, v int")
    replace_days(new, path, "day", [D1, D2])
    got = sorted(tuple(r) for r in read_table(spark, path, ["day", "k", "v"]).collect())
    assert got == [(D1, "z", 9), (D3, "c", 3)]
    replace_days(new, path, "day", [D1, D2])
    assert sorted(tuple(r) for r in read_table(spark, path, ["day", "k", "v"]).collect()) == got


def test_update_days_rewrites_only_touched_partitions(spark, scratch):
    path = os.path.join(scratch, "mart")
    df = spark.createDataFrame([(D1, "a", 1), (D2, "b", 2)], "day date, k string, v int")
    replace_days(df, path, "day", [D1, D2])
    stored = read_table(spark, path, ["day", "k", "v"])
    updated = stored.filter(F.col("day") == D2).withColumn("v", F.col("v") * 10)
    days = update_days(updated, path, "day", os.path.join(scratch, "staging"))
    assert days == [D2]
    got = sorted(tuple(r) for r in read_table(spark, path, ["day", "k", "v"]).collect())
    assert got == [(D1, "a", 1), (D2, "b", 20)]


def test_stored_payments_are_replaced_as_a_whole(spark, sf0001, scratch):
    orders, payments = os.path.join(scratch, "orders"), os.path.join(scratch, "payments")
    stale = spark.createDataFrame([(1, dt.date(1999, 1, 1))], "pay_payment_id long, pay_move_date date")
    stale.write.partitionBy("pay_move_date").parquet(payments)
    write_orders_and_payments(spark, sf0001, orders, payments)
    stored = spark.read.parquet(payments)
    assert stored.count() > 0 and stored.filter("pay_move_date = '1999-01-01'").count() == 0
    assert stored.join(spark.read.parquet(orders), "odr_order_id", "left_anti").count() == 0


def test_clustered_rows_of_a_key_share_a_file(spark, scratch):
    df = spark.range(2000).selectExpr("date_add(date'2020-01-01', cast(id % 3 as int)) day", "id % 40 k", "id v").repartition(5)
    write_clustered(df, scratch + "/t", "day", ["k"])
    stored = spark.read.parquet(scratch + "/t").withColumn("file", F.col("_metadata.file_path"))
    assert stored.count() == 2000
    assert stored.groupBy("day", "k").agg(F.countDistinct("file").alias("n")).filter("n > 1").count() == 0

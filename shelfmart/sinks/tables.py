"""Repeatable writes of stored marts.

A stored mart is a Parquet folder; daily marts are partitioned by their day
column. Every write goes through Spark's overwrite modes, so a rerun with the same
inputs leaves the same files' contents:

* ``replace_days``   replaces exactly the given day partitions; a day without rows
  is overwritten with an empty partition, so it reads back empty;
* ``update_days``    rewrites only the partitions an update touches, staging the
  new rows first because a table cannot be overwritten while it is being read;
  ``finish_update``  repeats the overwrite of an update that was stopped half-way;
* ``reload_table``   replaces all rows and keeps the stored schema;
* ``rebuild_table``  replaces the table and its schema;
* ``write_clustered`` lays a mart out for lookups: day partitions, rows of one
  (site, domain) stored together and sorted inside each file.

Partition columns are stored last by Spark; ``read_table`` restores the column
order the mart declares.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmart.jobs.fs import delete, exists, read_text, write_text


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored mart, in its declared column order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def _write_days(df: DataFrame, path: str, day_col: str) -> None:
    """Overwrite the day partitions that ``df`` has rows of. Most of a long history is names repeated by day, which zstd packs well."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(day_col).parquet(path)


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def replace_days(df: DataFrame, path: str, day_col: str, days: list[dt.date]) -> int:
    """Replace the partitions of ``days`` with the rows of ``df`` (which must only hold those days).

    The rows are computed once: the write itself counts them and notes their days. Returns
    the number of rows.
    """
    wanted = set(days)
    cols = [c for c in df.columns if c != day_col]
    data = df.filter(F.col(day_col).isin(sorted(wanted))).select(*cols, day_col)
    written = Observation()
    _write_days(data.observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set(F.col(day_col).cast("string")).alias("days")),
                path, day_col)
    found = written.get
    empty = df.select(*cols).limit(0)
    for day in sorted(wanted - {dt.date.fromisoformat(d) for d in found["days"]}):
        empty.write.mode("overwrite").parquet(os.path.join(path, f"{day_col}={day.isoformat()}"))
    return found["rows"]


def replace_window(df: DataFrame, path: str, day_col: str, start: dt.date, end: dt.date) -> int:
    """Replace every day partition in [start, end]; days outside are untouched. Returns the number of rows."""
    return replace_days(df, path, day_col, _days(start, end))


def update_days(updated: DataFrame, path: str, day_col: str, staging_root: str, days: list | None = None) -> list:
    """Overwrite day partitions of a table with the rows of ``updated``, which usually reads that table.

    ``days`` are the partitions to replace (None is the partition of rows without a day);
    those without rows become empty. By default they are the days present in ``updated``.
    The rows are written to a new staging folder, which is recorded before the table is
    touched: after a stop, ``finish_update`` completes the overwrite from there. A job calls
    it before it reads the table. Returns the days written.
    """
    spark = updated.sparkSession
    staging = os.path.join(staging_root, f"stage-{uuid.uuid4().hex[:12]}")
    cols = [c for c in updated.columns if c != day_col]
    updated = updated.select(*cols, day_col)
    _write_days(updated, staging, day_col)
    if days is None:
        days = [r[0] for r in spark.read.schema(updated.schema).parquet(staging).select(day_col).distinct().coalesce(1).collect()]
    record = {"staged": staging, "path": path, "day_col": day_col, "schema": updated.schema.jsonValue(),
              "days": [None if d is None else d.isoformat() for d in days]}
    write_text(spark, _pending(staging_root), json.dumps(record) + "\n")
    finish_update(spark, staging_root)
    delete(spark, staging)
    return days


def _pending(staging_root: str) -> str:
    return os.path.join(staging_root, "pending.json")


def finish_update(spark: SparkSession, staging_root: str) -> None:
    """Apply the recorded update of ``staging_root``, if one is open. Applying it twice changes nothing."""
    text = read_text(spark, _pending(staging_root))
    if not text or not text.endswith("\n"):  # a half-written record: its table is still untouched
        return
    record = json.loads(text)
    path, day_col = record["path"], record["day_col"]
    staged = spark.read.schema(StructType.fromJson(record["schema"])).parquet(record["staged"])
    _write_days(staged, path, day_col)
    present = {r[0] and r[0].isoformat() for r in staged.select(day_col).distinct().coalesce(1).collect()}
    for day in set(record["days"]) - present:
        folder = f"{day_col}={day or '__HIVE_DEFAULT_PARTITION__'}"
        staged.drop(day_col).limit(0).write.mode("overwrite").parquet(os.path.join(path, folder))
    write_text(spark, _pending(staging_root), "")


def reload_table(df: DataFrame, path: str) -> None:
    """Replace all rows, keeping the stored schema (columns cast to the stored types)."""
    spark = df.sparkSession
    if exists(spark, path):
        stored = spark.read.parquet(path).schema
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored])
    df.write.mode("overwrite").parquet(path)


def rebuild_table(df: DataFrame, path: str) -> None:
    """Drop and recreate the table from ``df``; the schema follows ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_clustered(df: DataFrame, path: str, day_col: str, cluster_cols: list[str]) -> None:
    """Partition files by day and store the rows of one cluster key together, sorted.

    Rows are hash-partitioned on (day, cluster keys), so one key's rows land in one
    file of its day partition, and sorted by the cluster keys inside the file so
    Parquet min/max statistics let lookups skip row groups.
    """
    cols = [c for c in df.columns if c != day_col]
    (df.repartition(day_col, *cluster_cols).sortWithinPartitions(day_col, *cluster_cols)
     .select(*cols, day_col).write.mode("overwrite").partitionBy(day_col).parquet(path))

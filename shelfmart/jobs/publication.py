"""Publication of yesterday's marts for readers, held back where their figures look incomplete.

Rows are written to a new folder first. A mart's newest list names the folder that readers see
of each day, so one small file switches a whole day at once, and a stop leaves the old rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import TOTAL_MONEY
from shelfmart.jobs.fs import Lease, file_names, read_text, write_new_text
from shelfmart.plans import adoption, cancellations, product_kpis, supply
from shelfmart.sources import Sources

WEEKS_BEFORE = 4

#: The checked marts: their rows since a day, the column of the day, and the measures that tell a broken load.
CHECKED_MARTS = {
    "product_daily_kpis": (lambda src, cfg, first: product_kpis.product_kpis_for_days(src, cfg, first, cfg.yesterday),
                           "tim_day", ["gmv_site", "nols_site", "ll"]),
    "sales_adoption": (lambda src, cfg, first: adoption.sales_adoption_for_days(src, cfg, first, cfg.yesterday),
                       "tim_day_winning_date", ["gmv_ts"]),
    "cancellations_and_cases": (lambda src, cfg, first: cancellations.cancellations_and_cases(src, cfg),
                                "tim_day_winning_date", ["gmv_domains_active"]),
    "seller_supply": (lambda src, cfg, first: supply.seller_supply(src, cfg), "tim_day_winning_date", ["ll", "ll_optineables"]),
}


def _lists(root: str, mart: str) -> str:
    return os.path.join(root, mart, "lists")


def _current(spark: SparkSession, root: str, mart: str) -> tuple[int, dict]:
    """Number and contents of the mart's newest complete list: a folder per published and per held-back day."""
    numbers = sorted((int(n.split(".")[0]) for n in file_names(spark, _lists(root, mart))), reverse=True)
    for number in numbers:
        text = read_text(spark, os.path.join(_lists(root, mart), f"{number}.json"))
        if text and text.endswith("\n"):  # else its writer was stopped
            return numbers[0], json.loads(text)
    return (numbers or [0])[0], {"published": {}, "held": {}}


def read_published(spark: SparkSession, root: str, mart: str, held: bool = False) -> DataFrame | None:
    """What readers see of a mart, or the rows held back from them; None if there is nothing."""
    folders = _current(spark, root, mart)[1]["held" if held else "published"]
    return spark.read.parquet(*folders.values()) if folders else None


def publish_checked_marts(spark: SparkSession, source: str, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Publish the day before the run date of each mart whose figures are complete, and report the figures.

    A figure is complete if it is at least half of the lowest that the same weekday had in the four weeks
    before, in each reported site. One incomplete figure holds the whole mart back: its
    rows are kept apart, and readers keep what they had. A later run publishes the repaired day.
    """
    cfg = cfg or RunConfig()
    src = Sources(spark, source)
    earlier = [cfg.yesterday - dt.timedelta(weeks=n) for n in range(1, WEEKS_BEFORE + 1)]
    report = []
    for mart, (compute, day_col, measures) in CHECKED_MARTS.items():
        with Lease(spark, os.path.join(root, "leases", f"{mart}.json")):
            folder = os.path.join(root, mart, "days", f"{cfg.yesterday}-{uuid.uuid4().hex[:12]}")
            rows = compute(src, cfg, earlier[-1])
            rows.filter(F.col(day_col) == F.lit(cfg.yesterday)).write.parquet(folder)
            stored = spark.read.parquet(folder)
            totals = {(r[day_col], r["sit_site_id"]): r for r in stored.unionByName(rows.filter(F.col(day_col).isin(earlier))).groupBy(
                day_col, "sit_site_id").agg(*[F.sum(m).cast(TOTAL_MONEY).alias(m) for m in measures]).filter(
                F.col("sit_site_id").isin(list(cfg.sites))).collect()}  # a row per checked day and reported site

            def total(day, site, measure):
                found = totals.get((day, site))
                return (found and found[measure]) or 0

            checks = []
            for measure in measures:
                for site in cfg.sites:
                    value, lowest = total(cfg.yesterday, site, measure), min(total(d, site, measure) for d in earlier)
                    checks.append((mart, measure, site, value, lowest, 2 * value >= lowest))
            published = all(c[-1] for c in checks)
            number, folders = _current(spark, root, mart)
            day = cfg.yesterday.isoformat()
            folders["held"].pop(day, None)
            folders["published" if published else "held"][day] = folder
            write_new_text(spark, os.path.join(_lists(root, mart), f"{number + 1}.json"), json.dumps(folders) + "\n")
        report += [(*c, published) for c in checks]
    exact = spark.createDataFrame([(*r[:3], str(r[3]), str(r[4]), *r[5:]) for r in report],
                                  "mart string, measure string, sit_site_id string, value string, lowest string, complete boolean, published boolean")
    return exact.withColumns({c: F.col(c).cast(TOTAL_MONEY) for c in ("value", "lowest")})

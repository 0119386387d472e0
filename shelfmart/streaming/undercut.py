"""Alerts on competitors that go below the price of a product's buy-box winner.

Competitor prices and product states arrive as two streams. A price is judged by the
state in force at its own time, so it waits until both streams are past that time; then
the result no longer depends on which of them was read first. For each product the last
known state and the rows that still wait are kept, for many products together, so that a
batch judges them all at once instead of one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfmart.sources.schemas import COMPETITOR_CHANGES, PRODUCT_CHANGES
from shelfmart.streaming.jobs import read_delivered, run_query

#: Rows of one delivery may be this far out of order.
DISORDER = "1 hour"
#: Products are dealt to so many groups, each with a state of its own.
GROUPS = 1024
#: One row of either stream: its product, its time in microseconds, the offer (NULL for a product state), price in cents and
#: holder. Numbers that may be NULL would be rounded by pandas: the holder travels as text, a missing price as one of the two below.
FIELDS = {"site": "string", "product": "bigint", "at": "bigint", "offer": "string", "price": "bigint", "winner": "string"}
#: No offer is below the first, and the second is below no state.
NO_STATE_PRICE, NO_OFFER_PRICE = -2 ** 63, 2 ** 63 - 1
ALERTS = {"site": "string", "product": "bigint", "offer": "string", "at": "bigint", "price": "bigint", "winner": "string",
          "winner_price": "bigint"}


def settle(rows: pd.DataFrame, before: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Alerts of the prices dated before ``before``, and the rows to keep: later ones and each product's last state."""
    rows = rows.drop_duplicates()
    rows = rows.assign(is_offer=rows["offer"].notna()).sort_values(
        ["site", "product", "at", "is_offer", "offer", "price", "winner"], ignore_index=True)
    place, product = np.arange(len(rows)), rows.groupby(["site", "product"], sort=False).ngroup().to_numpy()
    is_offer, past = rows["is_offer"].to_numpy(), rows["at"].to_numpy() < before
    held = np.maximum.accumulate(np.where(is_offer, -1, place))  # the last state up to each row, maybe another product's
    known = (held >= 0) & (product[held] == product)
    price = rows["price"].to_numpy()
    found = np.flatnonzero(is_offer & past & known & (price < price[held]))
    alerts = rows.iloc[found].assign(winner=rows["winner"].to_numpy()[held[found]], winner_price=price[held[found]])
    last = rows[~is_offer & past].drop_duplicates(["site", "product"], keep="last")
    return alerts[list(ALERTS)], pd.concat([last, rows[~past]])[list(FIELDS)]


def _judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    kept = [pd.DataFrame(dict(zip(FIELDS, state.get)))] if state.exists else []
    rows = pd.concat([*kept, *(batch[list(FIELDS)] for batch in batches)])
    rows = rows[rows["site"].notna()]  # the others only tell how far a stream has come
    if rows.empty:
        return
    watermark = state.getCurrentWatermarkMs()
    alerts, kept = settle(rows.astype({f: "int64" for f, kind in FIELDS.items() if kind == "bigint"}), watermark * 1000)
    kept = kept.astype(object).where(kept.notna(), None)
    state.update(tuple(kept[f].tolist() for f in FIELDS))
    waiting = kept["at"][kept["at"] >= watermark * 1000]
    if len(waiting):  # called again once the watermark has passed the first row that waits
        state.setTimeoutTimestamp(max(min(waiting) // 1000, watermark) + 1)
    if len(alerts):
        yield alerts


def stream_undercut_alerts(spark: SparkSession, competitor_landing: str, product_landing: str, out: str, checkpoint: str,
                           files_per_batch: int = 1, trigger_once: bool = True):
    """Append an alert for each competitor price strictly below the winner's price in force at its time.

    Both landings hold delivered change-log files in order of time. A row without a site or
    product gives no alert but says that its stream has come as far as its time: deliver one to
    each landing to have everything before it judged. Copies of a row count once. The file sink
    and the checkpoint together neither repeat nor lose an alert after a restart.
    """
    def read(landing: str, schema, offer, price, no_price, winner) -> DataFrame:
        rows = read_delivered(spark, landing, schema, files_per_batch)
        rows = rows.withColumns({"_event": F.col("chg_dttm").cast("timestamp"), "_price": price}).withWatermark("_event", DISORDER)
        return rows.select(
            "_event", F.pmod(F.xxhash64("sit_site_id", "prd_product_id"), F.lit(GROUPS)).alias("_group"),
            F.when(F.col("prd_product_id").isNotNull() & F.col("chg_dttm").isNotNull(), F.col("sit_site_id")).alias("site"),
            F.coalesce("prd_product_id", F.lit(0)).alias("product"), F.coalesce(F.unix_micros("_event"), F.lit(0)).alias("at"),
            offer.alias("offer"), F.coalesce((F.col("_price") * 100).cast("bigint"), F.lit(no_price)).alias("price"),
            winner.cast("string").alias("winner"))

    prices = read(competitor_landing, COMPETITOR_CHANGES, F.coalesce("comp_offer_id", F.lit("")), F.col("comp_item_price"),
                  NO_OFFER_PRICE, F.lit(None))
    states = read(product_landing, PRODUCT_CHANGES, F.lit(None).cast("string"),
                  F.when(F.col("status") == "active", F.col("ite_price_winner")), NO_STATE_PRICE, F.col("ite_item_id_winner"))
    found = prices.unionByName(states).groupBy("_group").applyInPandasWithState(
        _judge, ", ".join(f"{f} {kind}" for f, kind in ALERTS.items()), ", ".join(f"{f} array<{kind}>" for f, kind in FIELDS.items()),
        "append", GroupStateTimeout.EventTimeTimeout)
    money = [(F.col(c).cast("decimal(20,0)") / 100).cast("decimal(18,2)") for c in ("price", "winner_price")]
    alerts = found.select(
        F.col("site").alias("sit_site_id"), F.col("product").alias("prd_product_id"), F.col("offer").alias("comp_offer_id"),
        F.timestamp_micros("at").cast("timestamp_ntz").alias("chg_dttm"), money[0].alias("comp_item_price"),
        F.col("winner").cast("bigint").alias("ite_item_id_winner"), money[1].alias("ite_price_winner"), (money[1] - money[0]).alias("gap"))
    writer = alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return run_query(writer, trigger_once)

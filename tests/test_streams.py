"""The streaming jobs on small deliveries."""

import datetime as dt
import os

from shelfmart.sources.schemas import BIDS
from shelfmart.streaming.jobs import stream_bids_dedup


def test_dedup_keeps_rows_that_differ_in_any_column_and_little_state(spark, scratch):
    # Made-up sale lines: the first one comes again, in the same and in the next delivery.
    base = {f.name: None for f in BIDS.fields} | {"bid_id": 1, "sit_site_id": "MLB", "aud_ins_dttm": dt.datetime(2020, 1, 5, 4)}
    kinds = [base, base | {"photo_id": "x"}, base | {"mkt_marketplace_id": "x"}, base | {"bid_quantity_ok": 0},
             base | {"ite_gmv_flag": 0}, base | {"bid_id": None}, base | {"aud_ins_dttm": dt.datetime(2020, 1, 5, 5)}]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    for rows in (kinds[:4] + kinds[:1], kinds):
        spark.createDataFrame([tuple(r.values()) for r in rows], BIDS).coalesce(1).write.mode("append").parquet(landing)
        stream_bids_dedup(spark, landing, out, ckpt)
    found = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert len(found) == len(kinds) and set(found) == {tuple(r.values()) for r in kinds}

    keys = spark.read.format("statestore").load(ckpt).schema["key"].dataType
    assert keys.names == ["bid_id", "aud_ins_dttm", "_row"]

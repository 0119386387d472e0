"""Web archives: round trip of payloads, revisits, and one order over all captures."""

import base64
import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shelfmart.llm import warc

TIME = "2026-01-31T00:00:00Z"


def made_up_pages(n=400):
    """Pages made up for the tests, many of them copies, with URLs that can't be read among them."""
    rng = random.Random(9)
    bodies = [None, "", "<p>é</p>\r\n\r\nWARC/1.1\r\n", "x" * 300_000, *[f"<html>{i}</html>" for i in range(60)]]
    urls = [None, "", "http://[broken", "no scheme\r\nat all", *[f"https://www.Shop{i}.example:80{i}/a?b={i}" for i in range(9)]]
    return [(i, rng.choice(urls), rng.choice(bodies)) for i in range(n)]


def test_archives_give_back_every_page(spark, scratch):
    pages = made_up_pages()
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    rows = warc.archive_pages(spark, df, scratch, F.lit(TIME)).collect()
    last = defaultdict(int)
    for i, _, html in pages:
        last[html or ""] = max(last[html or ""], i)
    got = {r["page_id"]: r for r in rows}
    assert len(rows) == len(got) == len(pages)
    for i, _, html in pages:
        payload, r = (html or "").encode(), got[i]
        response = last[html or ""] == i
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if response else ("revisit", last[html or ""]))
    order = [(r["url_key"], r["captured_at"], r["page_id"]) for r in rows]
    assert order == sorted(order)


def test_small_payloads_and_repeated_rows(spark, scratch):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef"), (4, "u", "abcdef"), (None, "u", "ab")],
                               "page_id long, url string, html string")
    found = warc.capture_histories(warc.read_captures(warc.write_archives(df, scratch, F.lit(TIME), least_bytes=3))).collect()
    assert [(r["page_id"], r["refers_to"]) for r in found] == [(None, None), (1, None), (2, None), (3, 4), (4, None), (4, None)]
    assert warc.archive_pages(spark, df.limit(0), scratch, F.lit(TIME)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(12):
        runs = [sorted((rng.randrange(50), j, i) for i in range(rng.randrange(20))) for j in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_histories_are_in_order_of_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "RUN", 40)
    monkeypatch.setattr(warc, "BLOCK", 5)
    rng = random.Random(2)
    # Made up: few URLs, each captured many times, often twice at one time.
    pages = [(i, f"http://host{rng.randrange(3)}.example/", f"body {i}", f"2026-01-{rng.randint(10, 28)}T00:00:00Z") for i in range(600)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, time string").repartition(7)
    got = [(r["url"], r["captured_at"], r["page_id"]) for r in warc.archive_pages(spark, df, scratch, F.col("time")).collect()]
    assert got == sorted((url, time, i) for i, url, _, time in pages)


def test_blocks_are_merged_when_their_first_key_is_reached():
    rng = random.Random(4)
    runs = {str(j): sorted((rng.randrange(200), j, i) for i in range(rng.randint(1, 60))) for j in range(9)}
    blocks = sorted(((run[i][:1], name, run[i:i + 7]) for name, run in runs.items() for i in range(0, len(run), 7)), key=lambda b: b[:2])
    waiting, most = 0, 0

    def counted():
        nonlocal waiting, most
        for block in blocks:
            waiting += len(block[2])
            most = max(most, waiting)
            yield block

    merged = []
    for row in warc.merge_blocks(counted()):
        merged.append(row)
        waiting -= 1
    assert merged == sorted(row for run in runs.values() for row in run) and most < len(merged) / 2

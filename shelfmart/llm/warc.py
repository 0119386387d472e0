"""Web archives in WARC 1.1: writing, reading back, and one index over all captures.

Each record is a gzip member of its own. Reading an archive gives its captures as runs
sorted by URL key, time and id. The key range is cut into slices, and the parts of all runs
in a slice are merged with a loser tree, so that the histories of all URLs come out in one
global order. Runs come in blocks, and a block is read only when the merge gets to its first
key, so that no more than one block or so of each run lies in memory.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.common import open_input, open_output, spread, staged

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive is closed when it has this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Captures sorted in memory at once, and those of a run that the merge reads at once.
RUN, BLOCK = 100_000, 1000
CAPTURE = ("url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, offset long")
CAPTURE_NAMES = [c.split()[0] for c in CAPTURE.split(", ")]


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, in lower case and without www, so that
    pages of a site sort together. A URL that can't be read is its own key."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None) -> str:
    """The same page has the same record name in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, captured_at: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit without payload if it refers to another page's record."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_name(page_id)}",
            f"WARC-Date: {captured_at}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", f"X-Payload-Length: {len(payload)}"]
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if url is not None:  # a header can't hold line ends
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        head += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: {record_name(refers_to)}", f"X-Refers-To-Page-ID: {refers_to}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_records(file) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an open archive, read piece by piece."""
    offset, place, waiting = 0, 0, b""
    while waiting or (waiting := file.read(1 << 20)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            parts.append(member.decompress(waiting))
            place += len(waiting) - len(member.unused_data)
            waiting = member.unused_data
            if not member.eof and not (waiting := file.read(1 << 20)):
                raise ValueError(f"the archive ends within the record at {offset}")
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, fields, rest[: int(fields["Content-Length"])]
        offset = place


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, payload hash and refers_to of pages whose payload the page with the largest
    id holds too. Only ids and hashes are shuffled; payloads under ``least_bytes`` never count."""
    held = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("hash"))
    last = held.groupBy("hash").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return held.join(last.drop("n"), "hash").filter(F.col("page_id") < F.col("refers_to")).distinct()


def write_archives(pages: DataFrame, folder: str, captured_at: Column, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the archives' paths.

    A null html is an empty payload. Of equal payloads the page with the largest id is the
    response and the others revisit it; rows that repeat that id, or have none, are responses.
    ``captured_at`` is each record's time as text, as in 2026-01-31T00:00:00Z. Each attempt of a
    task writes archives of its own, and only those of completed tasks are returned.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), captured_at.alias("captured_at"))
    revisits = find_revisits(rows, least_bytes).select(F.col("page_id").alias("_id"), F.col("hash").alias("_hash"), "refers_to")
    rows = rows.join(revisits, (F.col("page_id") == F.col("_id")) & (F.sha1("html") == F.col("_hash")), "left").select(
        "page_id", "url", "html", "captured_at", "refers_to")

    def write(batches):
        out = None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "captured_at", "refers_to"))):
                if out is None:
                    out = open_output(path := f"{folder}/{uuid.uuid4().hex}.warc.gz")
                page_id, url, html, time, refers_to = row
                out.write(make_record(page_id, url, html.encode(), time, refers_to))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [path]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    return spread(pages.sparkSession, map(tuple, rows.mapInArrow(write, "archive string").collect()), "archive string")


def read_captures(archives: DataFrame) -> DataFrame:
    """The captures of each archive in sorted runs: CAPTURE's columns, run, place in it, and the
    key of the first capture of the row's block.

    A response's digest is worked out from its payload and must be the one in its header.
    """
    def read(batches):
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                found = []
                with open_input(path) as file:
                    for offset, fields, block in read_records(file):
                        stored = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        size = int(fields["X-Payload-Length"])
                        if fields["WARC-Type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            if digest(payload) != stored:
                                raise ValueError(f"damaged record at {offset} of {path}")
                            size = len(payload)
                        url, page, other = (fields.get(k) for k in ("WARC-Target-URI", "X-Page-ID", "X-Refers-To-Page-ID"))
                        found.append((url_key(url or ""), fields["WARC-Date"], page and int(page), url, size, stored,
                                      fields["WARC-Type"], other and int(other), path, offset))
                        if len(found) >= RUN:
                            yield sorted_run(found)
                            found = []
                if found:
                    yield sorted_run(found)

    def sorted_run(found: list[tuple]) -> pa.RecordBatch:
        found.sort(key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0, r[9]))
        run = uuid.uuid4().hex
        rows = [(*row, run, i, *found[i - i % BLOCK][:3]) for i, row in enumerate(found)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RUN_TYPES)], RUN_TYPES.names)

    return archives.mapInArrow(read, RUN_COLUMNS)


RUN_COLUMNS = f"{CAPTURE}, run string, place long, first_key string, first_time string, first_id long"
RUN_TYPES = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in RUN_COLUMNS.split(", ")])


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Rows of sorted runs in one order, by a loser tree: each inner node keeps the loser of
    its match, so the next row costs one match for each level."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    # A run that has ended has the key (1,), which loses to every (0, row).
    keys = [next(((0, row) for row in h), (1,)) for h in heads]
    losers = [-1] * k

    def play(i: int) -> int:
        node = (i + k) // 2
        while node:
            if losers[node] < 0:  # the first to come waits for the other half
                losers[node] = i
                return -1
            if keys[losers[node]] < keys[i]:
                losers[node], i = i, losers[node]
            node //= 2
        return i

    winner = -1
    for i in range(k):
        winner = max(winner, play(i))
    while winner >= 0 and keys[winner] != (1,):
        yield keys[winner][1]
        keys[winner] = next(((0, row) for row in heads[winner]), (1,))
        winner = play(winner)


def merge_blocks(blocks: Iterator[tuple[tuple, str, list[tuple]]]) -> Iterator[tuple]:
    """Rows of all runs in one order, from blocks (first key, run, rows) in order of first keys.

    When a block comes, all rows below its first key are merged: no later block has any of them.
    """
    waiting: dict[str, list[tuple]] = {}
    for first, run, rows in blocks:
        ready = []
        for other, held in list(waiting.items()):
            if cut := bisect_left(held, first):
                ready.append(held[:cut])
                if cut == len(held):
                    del waiting[other]
                else:
                    waiting[other] = held[cut:]
        yield from merge_runs(ready)
        waiting.setdefault(run, []).extend(rows)
    yield from merge_runs(list(waiting.values()))


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page id, from the runs of ``read_captures``.

    Partitions follow one another in that order. A URL with very many captures spans several
    partitions, as time and id are part of the key.
    """
    runs = staged(captures, "capture-runs")
    place = {f.name: i for i, f in enumerate(RUN_TYPES)}
    run, first = place["run"], place["first_key"]

    def key(url: str, time: str, page: int | None) -> tuple:
        return url, time, page is not None, page or 0  # nulls can't be compared: a missing id comes first, as in Spark's order

    def merge(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        blocks = ((key(*block[1:]), block[0], [(*key(*r[:3]), r[run], r[run + 1], r) for r in part])
                  for block, part in groupby(rows, lambda r: (r[run], *r[first:first + 3])))
        merged = (row[-1][:run] for row in merge_blocks(blocks))
        while some := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), RUN_TYPES)], CAPTURE_NAMES)

    return runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions(
        "first_key", "first_time", "first_id", "run", "place").mapInArrow(merge, CAPTURE)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, captured_at: Column) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and return their merged index, read back from them."""
    return capture_histories(read_captures(write_archives(pages, folder, captured_at)))

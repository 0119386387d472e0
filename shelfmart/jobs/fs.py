"""Small file-system helpers (markers and leases) through Hadoop's FileSystem API,
so they work on any file system the cluster uses."""

from __future__ import annotations

import json
import threading
import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling job itself made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that must not exist yet: of two writers, one fails."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder; none if there is no such folder."""
    fs, p = _fs(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


class Lease:
    """Exclusive right to write one mart, renewed for as long as its holder runs.

    Whoever finds a lease watches it for ``ttl_s``: if it is renewed, another writer is at
    work; if not, that writer was stopped and the lease is taken over. No clocks are compared.
    """

    def __init__(self, spark: SparkSession, path: str, ttl_s: float = 30):
        self.spark, self.path, self.ttl_s = spark, path, ttl_s
        self.owner = uuid.uuid4().hex
        self.left = threading.Event()
        self.renewing: threading.Thread | None = None

    def _renew(self) -> None:
        renewals = 0
        while not self.left.wait(self.ttl_s / 5):
            renewals += 1
            write_text(self.spark, self.path, json.dumps({"owner": self.owner, "renewals": renewals}))

    def __enter__(self):
        found = read_text(self.spark, self.path)
        if found is not None:
            time.sleep(self.ttl_s)
            if read_text(self.spark, self.path) != found:
                raise RuntimeError(f"another writer holds {self.path}")
            fs, p = _fs(self.spark, self.path)
            fs.rename(p, _fs(self.spark, f"{self.path}.stopped-{self.owner}")[1])
        write_new_text(self.spark, self.path, json.dumps({"owner": self.owner, "renewals": 0}))
        self.renewing = threading.Thread(target=self._renew, daemon=True)
        self.renewing.start()
        return self

    def __exit__(self, *exc):
        self.left.set()
        self.renewing.join()
        current = read_text(self.spark, self.path)
        if current and json.loads(current).get("owner") == self.owner:
            delete(self.spark, self.path)
        return False

"""Secret scans over every version of every document, each distinct text read once.

A text is a blob named by the SHA-256 of its bytes. The ledger is a folder of finished
scans: for each blob and version of the rules, what was found. A run scans the blobs
that the ledger lacks for the current rules, adds them, and joins findings back to all
documents that hold the blob.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.jobs.fs import exists
from shelfmart.llm.common import texts

#: Changes with the rules below, so that a new version scans every blob again.
RULES_VERSION = "1"
#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex")
#: A name and a value given to it: the value is group 2.
ASSIGNMENT = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                        re.ASCII | re.IGNORECASE)
SHORTEST_VALUE = 6
#: Runs that can't begin earlier, so the least length can stand in the pattern.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")

SPANS = "array<struct<kind:string,start:int,end:int>>"
FINDINGS = f"blob string, rules string, spans {SPANS}"


def find_secrets(text: str) -> list[dict]:
    """Secrets by start and kind; positions count code points, the end is exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def _scan(batches):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [find_secrets(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(found, kind)],
                                         ["blob", "rules", "spans"])


def scan_documents(docs: DataFrame, ledger: str, rules: str = RULES_VERSION) -> DataFrame:
    """doc_id, blob and spans of every document, from the ledger folder and a scan of new blobs.

    One row for each input row, repeated ones included; versions of a document are rows of
    one doc_id. A null or empty text has no spans. Rerunning after a stop scans only what
    is missing.
    """
    spark = docs.sparkSession
    rows = texts(docs).withColumn("blob", F.sha2("text", 256))
    held = rows.select("doc_id", "blob")
    known = spark.read.schema(FINDINGS).parquet(ledger) if exists(spark, ledger) else spark.createDataFrame([], FINDINGS)
    seen = known.filter(F.col("rules") == rules)
    # One holder of each unseen blob gives its text; only ids and hashes are grouped.
    new = held.groupBy("blob").agg(F.min("doc_id").alias("holder")).join(seen.select("blob"), "blob", "left_anti")
    new = new.withColumnRenamed("blob", "new_blob")
    chosen = rows.join(new, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("new_blob")), "left_semi")
    chosen = chosen.select("blob", F.lit(rules).alias("rules"), "text")
    chosen.mapInArrow(_scan, FINDINGS).write.mode("append").parquet(ledger)
    # Blobs held by repeated rows, or scanned by two runs at once, are in the ledger twice with equal findings.
    found = spark.read.schema(FINDINGS).parquet(ledger).filter((F.col("rules") == rules) & (F.size("spans") > 0))
    found = found.select("blob", "spans").dropDuplicates(["blob"])
    return held.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact_documents(docs: DataFrame, ledger: str, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; n_chars follows the new text.

    All documents stay, clean ones as they are. A null text stays null.
    """
    dirty = scan_documents(docs, ledger).filter(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"])

    # Overlapping findings are masked together; the text between them is kept.
    def step(done, span):
        return F.struct(F.concat(done["text"], F.when(span["start"] >= done["at"], F.concat(
            F.substr(F.col("doc.text"), done["at"] + 1, span["start"] - done["at"]), F.lit(mask))).otherwise(F.lit(""))).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"))

    masked = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
                         lambda done: F.concat(done["text"], F.substr(F.col("doc.text"), done["at"] + 1)))
    # A document travels as one struct, so that its columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.sha2("text", 256).alias("blob")).join(dirty, "blob", "left")
    found = rows.select(F.when(F.size("spans") > 0, F.col("doc").withField("text", masked)).otherwise(F.col("doc")).alias("doc"), "spans")
    size = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
    return found.select(F.when(F.size("spans") > 0, F.col("doc").withField("n_chars", size)).otherwise(F.col("doc")).alias("doc")).select("doc.*")

"""Near-duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints within d bits of each other have one in the middle, at most d/2 bits
from either. So each distinct fingerprint emits all variants within half the distance,
and fingerprints that share a variant are linked. All that share one are near each
other: linking them to one of them keeps every group whole without emitting its pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmart.llm.common import staged, texts
from shelfmart.operators.graphs import connected_components

SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """A bit is set if it is in over half of the hashes of the text's shingles.

    Words are split at ASCII white space, A-Z in lower case. A text with fewer words than
    a shingle has one of them all; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip([0, *(e + 1 for e in ends)], ends[shingle - 1:])] or [
        xxh64_intdigest(joined, SEED)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int32) * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and simhash (64 bits, as a signed long) of every document; a null text counts as empty."""
    def compute(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "simhash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(compute, f"doc_id {kind}, simhash long")


def flips(most: int) -> list[tuple[int, int]]:
    """Every mask of up to ``most`` of 64 bits, as a signed long, with its number of bits."""
    masks = [(sum(1 << b for b in bits), n) for n in range(most + 1) for bits in combinations(range(64), n)]
    return [(m - (1 << 64) if m >> 63 else m, n) for m, n in masks]


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links a, b that join all ``nodes`` (simhash, node; each simhash once) within ``distance`` bits.

    For an odd distance one of two fingerprints flips a bit more than the other, so the
    centre of a variant is one that reached it by the smaller number of flips.
    """
    near, far = distance // 2, distance - distance // 2
    masks = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(n).alias("flipped")) for m, n in flips(far)])
    variants = nodes.select("simhash", "node", F.explode(masks).alias("m")).select(
        F.col("simhash").bitwiseXOR(F.col("m.mask")).alias("variant"), F.col("m.flipped").alias("flipped"), "simhash", "node")
    shared = Window.partitionBy("variant").orderBy((F.col("flipped") > near).cast("int"), "node")
    centre = F.first(F.struct("flipped", "simhash", "node")).over(shared)
    return variants.withColumn("centre", centre).filter(
        (F.col("centre.node") != F.col("node")) & (F.col("centre.flipped") <= near)
        & (F.bit_count(F.col("simhash").bitwiseXOR(F.col("centre.simhash"))) <= distance)
    ).select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, simhash and component_id of every document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; the
    component is the smallest doc_id that links lead to. Equal texts, repeated rows and all
    texts without words share a fingerprint and so a component. A group of documents
    that all lack an id has a null component.
    """
    rows = staged(fingerprints(docs, shingle), "simhash")
    groups = rows.groupBy("simhash").agg(F.min("doc_id").alias("node"))
    links = near_links(groups.filter(F.col("node").isNotNull()), distance)
    components = connected_components(links.withColumn("all", F.lit(0)), "all").select("node", "component")
    named = groups.join(components, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "simhash", "left").select("doc_id", "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id.

    Repeated rows of that id count once. Rows without an id are no group's first and stay.
    """
    groups = near_duplicates(docs.filter(F.col("doc_id").isNotNull()), shingle, distance)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter(F.col("doc_id").isNull())).select(*docs.columns)

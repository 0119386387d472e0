"""The corpus pipeline over documents made up for the test."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shelfmart.llm.bpe_codec import decode_documents
from tests.llm.test_models import labelled


def test_every_stage_takes_effect(spark, scratch, byte_bpe):
    docs, labels, marks = labelled(spark, 600)
    copies = docs.filter("doc_id < 100").withColumn("doc_id", F.col("doc_id") + 1000)
    secret = docs.filter("doc_id >= 500").withColumn("text", F.concat("text", F.lit(" password=madeup123")))
    docs = docs.filter("doc_id < 500").unionByName(copies).unionByName(secret)
    docs.write.parquet(scratch + "/documents.parquet")
    labels.write.parquet(scratch + "/labels.parquet")
    rows, kept = spark.read.parquet(scratch + "/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch)
        assert rows.columns == docs.columns
        path = f"{scratch}/{name.replace(' ', '-')}"
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        kept[name] = {r["doc_id"]: r["text"] for r in rows.select("doc_id", "text").collect()}
    toxic = {i for i, _, t in marks if t}
    assert len(toxic & kept["toxicity"].keys()) < 0.05 * len(toxic)
    assert len(kept["toxicity"]) > 0.95 * (docs.count() - len(toxic) * 7 / 6)
    assert not any(i >= 1000 for i in kept["near duplicates"])
    assert kept["near duplicates"].keys() == kept["secrets"].keys() == {i for i in kept["toxicity"] if i < 1000}
    assert all(("madeup123" not in t) and ("[SECRET]" in t) == (i >= 500) for i, t in kept["secrets"].items())
    final = corpus_pipeline.run(spark, scratch)
    mixed = decode_documents(final, byte_bpe).collect()
    assert {r["text"] for r in mixed} <= set(kept["secrets"].values()) and len({r["doc_id"] for r in mixed}) > 50
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["n_tokens"] for r in mixed)


def test_empty_and_odd_tables_pass_through_every_stage(spark, odd, empty, scratch):
    _, labels, _ = labelled(spark, 60)
    labels.write.parquet(scratch + "/labels.parquet")
    for docs in (empty, odd.unionByName(odd)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, scratch)
        assert "ids" in docs.columns and docs.count() >= 0

"""A training corpus from raw documents, in stages that each read what the last one kept.

Toxic documents go, one document of each near-duplicate group stays, secrets are masked,
sources are mixed to their weights, and the result is encoded as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.llm import bpe_codec, secret_scan, simhash, source_mix, toxicity
from shelfmart.llm.common import read_table, staged
from shelfmart.llm.queries import BYTE_BPE, CATEGORIES
from shelfmart.llm.vocabulary import tokenizer_file
from shelfmart.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that aren't toxic; the classifiers learn from those of ``docs`` with labels."""
    return toxicity.keep_clean(docs, toxicity.train_chain(docs, read_table(spark, sf_dir, "labels"), CATEGORIES), "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.redact_documents(docs, scratch_path(spark, "secret-ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mix.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe_codec.encode_documents(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the corpus made from the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

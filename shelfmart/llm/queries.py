"""The operators applied to the whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm import (bpe_codec, chat_format, hard_negatives, lexical_search, quality_rules, secret_scan, simhash, source_mix, token_counts, token_files, toxicity,
                           warc)
from shelfmart.llm.common import read_table, staged
from shelfmart.llm.vocabulary import tokenizer_file
from shelfmart.session import scratch_path

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"
END_OF_DOCUMENT = 1
#: Labelled categories in the order of the chain: that a text is good also tells something of its tone.
CATEGORIES = ["quality", "toxic"]
CAPTURED_AT = "2026-01-01T00:00:00Z"


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Number, places and a digest of the places of secrets in every document.

    With the ledger folder of earlier runs, only texts that it lacks are scanned.
    """
    found = secret_scan.scan_documents(read_table(spark, folder, "documents"), ledger or scratch_path(spark, "secret-ledger"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = {f"n_{k}": F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in secret_scan.KINDS}
    return found.select("doc_id", *[n.cast("long").alias(name) for name, n in counts.items()], F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from the token files."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file(WORD_BPE),
                                          scratch_path(spark, "token-files"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    return source_mix.mix_sources(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity of every document, and whether it is toxic."""
    docs = read_table(spark, folder, "documents")
    chain = toxicity.train_chain(docs, read_table(spark, folder, "labels"), CATEGORIES)
    return toxicity.score_documents(docs, chain).select("doc_id", "p_quality", "p_toxic", "toxic")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.apply_rules(docs, quality_rules.train_rules(docs, read_table(spark, folder, "labels")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    path = tokenizer_file(BYTE_BPE)
    encoded = bpe_codec.encode_documents(read_table(spark, folder, "documents"), path)
    return bpe_codec.decode_documents(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Record of every page in the web archives, in order of URL and time."""
    found = warc.archive_pages(spark, read_table(spark, folder, "pages"), scratch_path(spark, "archives"), F.lit(CAPTURED_AT))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation's turns and learned text, read back from the formatted texts."""
    written = staged(chat_format.format_conversations(conversations), "conversations")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chat_format.read_conversations(written).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five nearest positives of every fiftieth row."""
    return hard_negatives.mine_negatives(embeddings, F.col("vec_id") % 50 == 0)

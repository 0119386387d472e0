"""Token counts by byte-pair merging, without producing ids.

Each distinct piece of text is a linked list of byte symbols and a heap of its
adjacent pairs by rank. The lowest pair is merged until none is left; the count is
the symbols at the start less the merges. Pieces repeat, so counts are remembered.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.common import texts
from shelfmart.llm.vocabulary import Vocabulary, shared_vocabulary, vocabulary


def count_merged(piece: bytes, vocab: Vocabulary) -> int:
    """Tokens that ``piece`` has when no pair can be merged any more."""
    rank_of, merged = vocab.ranks.get, vocab.merged
    tokens = len(piece)
    symbol = [*map(vocab.byte_ids.__getitem__, piece), -1]  # -1 ends the list: no pair has it
    after, before = list(range(1, tokens + 2)), list(range(-1, tokens))
    heap = [rank << 32 | i for i in range(tokens - 1)
            if (rank := rank_of(symbol[i] << 32 | symbol[i + 1])) is not None]
    heapify(heap)
    while heap:
        lowest = heappop(heap)
        rank, i = lowest >> 32, lowest & 0xFFFFFFFF
        j = after[i]
        if rank_of(symbol[i] << 32 | symbol[j]) != rank:
            continue  # one of its symbols has been merged since
        symbol[i] = new = merged[rank]
        symbol[j] = -1
        tokens -= 1
        after[i] = k = after[j]
        before[k] = i
        if (rank := rank_of(new << 32 | symbol[k])) is not None:
            heappush(heap, rank << 32 | i)
        if (h := before[i]) >= 0 and (rank := rank_of(symbol[h] << 32 | new)) is not None:
            heappush(heap, rank << 32 | h)
    return tokens


class PieceCounts(dict):
    """Token counts of pieces, worked out on first use. Emptied when it has ``most``
    entries, which bounds a worker's memory; frequent pieces soon return."""

    def __init__(self, vocab: Vocabulary, most: int = 1_000_000):
        super().__init__()
        self.vocab, self.most = vocab, most

    def __missing__(self, piece: str) -> int:
        count = count_merged(piece.encode(), self.vocab)
        if len(self) >= self.most:
            self.clear()
        if len(piece) <= 64:
            self[piece] = count
        return count

    def of_text(self, text: str) -> int:
        sections, added = self.vocab.sections(text)
        return len(added) + sum(sum(map(self.__getitem__, self.vocab.pieces(s))) for s in sections)


@lru_cache(maxsize=1)
def piece_counts(vocabulary_text: str) -> PieceCounts:
    """Counts of one Python worker: its later tasks find those of earlier ones."""
    return PieceCounts(vocabulary(vocabulary_text))


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens), one
    row for each input row, repeated ones included. A null or empty text has 0 tokens.
    The strings of added tokens count as one token wherever they stand.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary_file)

    def count(batches):
        counts = piece_counts(shared.value)
        for batch in batches:
            found = [counts.of_text(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)

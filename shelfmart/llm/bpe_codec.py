"""Encoding texts as BPE token ids, and decoding ids.

New pieces of text are encoded together. An index maps each mergeable pair to all
its positions in them; ranks that occur are applied in ascending order, each to all
its positions, and every merge updates the lists of the pairs beside it.

Ids travel as little-endian unsigned 32-bit integers in a binary column, which
``numpy.frombuffer(value, "<u4")`` reads without a copy.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.common import slices, texts
from shelfmart.llm.vocabulary import Vocabulary, shared_vocabulary, vocabulary


def encode_pieces(pieces: list[bytes], vocab: Vocabulary) -> list[bytes]:
    """Token ids of each piece."""
    rank_of = vocab.ranks.get
    symbol: list[int] = []
    for piece in pieces:
        symbol += map(vocab.byte_ids.__getitem__, piece)
        symbol.append(-1)  # ends the piece: no pair has it
    n = len(symbol)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    positions: dict[int, list[int]] = {}
    for i, rank in enumerate(map(rank_of, [a << 32 | b for a, b in zip(symbol, symbol[1:])])):
        if rank is not None:
            positions.setdefault(rank, []).append(i)
    active = sorted(positions)  # a sorted list is a heap
    while active:
        rank = heappop(active)
        new, (left, right) = vocab.merged[rank], vocab.pairs[rank]
        for i in sorted(positions.pop(rank)):
            j = after[i]
            if symbol[i] != left or symbol[j] != right:
                continue  # merged with another neighbour since
            symbol[i], symbol[j] = new, -2
            after[i] = k = after[j]
            before[k] = i
            h = before[i]
            for at, beside in ((i, rank_of(new << 32 | symbol[k])), (h, rank_of(symbol[h] << 32 | new) if h >= 0 else None)):
                if beside is not None:
                    if beside in positions:
                        positions[beside].append(at)
                    else:
                        positions[beside] = [at]
                        heappush(active, beside)
    left_over = np.array(symbol, np.int64)
    left_over = left_over[left_over != -2]
    ends = (4 * np.flatnonzero(left_over == -1)).tolist()
    ids = left_over.astype("<u4").tobytes()
    return [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]


class Encoder:
    """Encodes texts and remembers the ids of up to about ``most`` pieces."""

    def __init__(self, vocab: Vocabulary, most: int = 300_000):
        self.vocab, self.most = vocab, most
        self.known: dict[str, bytes] = {}

    def encode(self, values: list[str]) -> list[bytes]:
        """Ids of each text; added tokens' strings get their own ids."""
        split = []
        for text in values:
            sections, added = self.vocab.sections(text)
            split.append(([self.vocab.pieces(s) for s in sections], added))
        if len(self.known) > self.most:
            self.known.clear()
        pieces = {p for parts, _ in split for pieces in parts for p in pieces}
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, encode_pieces([p.encode() for p in new], self.vocab)))
        found = []
        for parts, added in split:
            ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in parts]
            found.append(ids[0] + b"".join(np.uint32(a).tobytes() + b for a, b in zip(added, ids[1:])))
        return found


@lru_cache(maxsize=1)
def encoder(vocabulary_text: str) -> Encoder:
    """One encoder per Python worker: its later tasks find the pieces of earlier ones."""
    return Encoder(vocabulary(vocabulary_text))


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids of every document: doc_id, ids, n_tokens.

    One row for each input row, repeated ones included; a null or empty text has no
    ids. No tokens are added at the ends, and texts are neither cut nor padded.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary_file)

    def encode(batches):
        for batch in batches:
            values = batch.column("text").to_pylist()
            for i, j in slices(values, 500_000):
                ids = encoder(shared.value).encode(values[i:j])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), pa.array(ids, pa.binary())],
                                                 ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(encode, f"doc_id {kind}, ids binary").withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The rows of ``encoded`` with the text that their ids stand for.

    Bytes that are no UTF-8, which only a cut sequence of ids can give, become U+FFFD.
    Null ids give an empty text. A column named text is replaced.
    """
    shared = shared_vocabulary(encoded.sparkSession, vocabulary_file)
    rest = [c for c in encoded.columns if c != "text"]

    def decode(batches):
        token_bytes = vocabulary(shared.value).token_bytes
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            found = [b"".join(map(token_bytes.__getitem__, np.frombuffer(x or b"", "<u4").tolist())).decode(errors="replace")
                     for x in ids]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(found, pa.string())],
                                             [*rest, "text"])

    rows = encoded.select(*rest)
    return rows.mapInArrow(decode, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", text string")

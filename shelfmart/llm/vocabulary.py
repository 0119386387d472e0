"""Byte-level BPE vocabularies in the tokenizers library's JSON format."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Contractions, then words, numbers and symbols with the space before them, then other space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that every Unicode version since 3.0 puts in the same class. Classes of
#: others depend on the library's version, so texts with them are split by the library.
UNSETTLED = regex.compile(r"[^\x00-ȟΑ-ΡΣ-ώЁ-ЌЎ-я‐-‧‰-⁆"
                          r"€、-〕ぁ-ゔァ-ヾ一-龥가-힣]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The file's text for every executor; a vocabulary is a few megabytes whatever the corpus."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is visible,
    else the next unused one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Vocabulary:
    """Merge ranks over token ids, and the bytes of each id.

    ``ranks`` maps ``left << 32 | right`` to the pair's rank, ``merged`` a rank to the
    id of the joined token, ``pairs`` a rank to its two ids, ``byte_ids`` a byte to its id.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab = spec["model"]["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.pairs = [(vocab[a], vocab[b]) for a, b in pairs]
        self.merged = [vocab[a + b] for a, b in pairs]
        chars = byte_characters()
        self.byte_ids = [vocab[c] for c in chars]
        to_byte = {c: b for b, c in enumerate(chars)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(map(to_byte.__getitem__, token))
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        self._added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self._library = Tokenizer.from_str(text)

    def sections(self, text: str) -> tuple[list[str], list[int]]:
        """The texts between added tokens, and the ids of those tokens."""
        if not any(token in text for token in self.added):
            return [text], []
        return self._added.split(text), [self.added[t] for t in self._added.findall(text)]

    def pieces(self, text: str) -> list[str]:
        """The pieces within which merges take place."""
        if text.isascii() or not UNSETTLED.search(text):
            return PIECES.findall(text)
        return [text[i:j] for _, (i, j) in self._library.pre_tokenizer.pre_tokenize_str(text)]


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """One vocabulary per Python worker, kept for its later tasks."""
    return Vocabulary(text)

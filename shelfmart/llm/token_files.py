"""Token ids of a corpus as binary files, in ascending order of document ids.

A file holds one block of Simple-8b words for each document, then a directory:

    8 bytes   MAGIC
    words     little-endian unsigned 64-bit integers
    4 arrays  of one little-endian 64-bit integer for each document: id, 1 if it has an
              id or 0, number of token ids, number of words
    8 bytes   number of documents
    8 bytes   MAGIC

The directory gives every block's place, so that a reader can take any run of
documents and decode it in one go.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmart.llm.common import open_input, open_output, slices, spread, texts
from shelfmart.llm.simple8b import pack, unpack
from shelfmart.llm.vocabulary import UNSETTLED, shared_vocabulary

MAGIC = b"TOKENS8B"
#: Separators that str.split() knows and tokenizers don't.
CONTROL_SPACES = "\x1c\x1d\x1e\x1f"
FILE_SCHEMA = "part int, path string, documents long, ids long"


class WordEncoder:
    """Token ids by the tokenizers library, which encodes each word once while it is known.

    That holds for a vocabulary that lower-cases, drops white space and marks the ends of
    words: its tokens never reach over white space, so a text's ids are those of its words one
    after the other. Texts are encoded whole with any other vocabulary.
    """

    def __init__(self, vocabulary: str, most: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.most = Tokenizer.from_str(vocabulary), most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        spec = json.loads(vocabulary)
        suffix = spec["model"].get("end_of_word_suffix")
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        self.by_word = bool(suffix) and "Lowercase" in steps
        if self.by_word:
            tokens = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(1 + max(tokens.values()), bool)
            self.ends_word[[i for token, i in tokens.items() if token.endswith(suffix)]] = True

    @staticmethod
    def words(text: str) -> list[str]:
        if any(c in text for c in CONTROL_SPACES):
            marks = str.maketrans({c: chr(0xE000 + i) for i, c in enumerate(CONTROL_SPACES)})
            if not any(chr(0xE000 + i) in text for i in range(len(CONTROL_SPACES))):
                back = str.maketrans({chr(0xE000 + i): c for i, c in enumerate(CONTROL_SPACES)})
                return [w.translate(back) for w in text.translate(marks).split()]
            return [text]
        return text.split()

    @staticmethod
    def is_settled(text: str) -> bool:
        """Whether Python and the library agree on the text's letters and their lower case.
        That of a capital sigma depends on its place in a word for Python alone."""
        return text.isascii() or "Σ" not in text and not UNSETTLED.search(text)

    def encode_each(self, values: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(values, add_special_tokens=False)]

    def encode_plain(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, encoded together and cut where a token ends a word."""
        ids = np.frombuffer(self.encode_each([" ".join(words)])[0], np.uint32)
        cuts = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(cuts) != len(words):
            return self.encode_each(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode(self, values: list[str], end: bytes) -> list[bytes]:
        """Ids of each text and ``end``, as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [ids + end for ids in self.encode_each(values)]
        settled = [self.is_settled(t) for t in values]
        split = [self.words(t.lower() if plain else t) for t, plain in zip(values, settled)]
        if len(self.known) > self.most:  # words of these texts stay: the common ones are among them
            self.known = {w: self.known[w] for w in set().union(*split) if w in self.known}

        def unknown(plain: bool) -> set[str]:
            return set().union(*(set(words).difference(self.known) for words, p in zip(split, settled) if p == plain))

        # Tokens never hold both letters and symbols, so the symbols after a word are encoded apart from it.
        new = unknown(True)
        letters = {w for w in new if w.isalpha()}
        parts = {w: (stem, w[len(stem):]) for w in new.difference(letters) if (stem := w.rstrip(punctuation)).isalpha()}
        letters.update(stem for stem, _ in parts.values())
        letters = list(letters.difference(self.known))
        for i in range(0, len(letters), 1000):
            self.known.update(zip(letters[i:i + 1000], self.encode_plain(letters[i:i + 1000])))
        others = unknown(False).union(new.difference(parts), {marks for _, marks in parts.values()})
        others = list(others.difference(self.known))
        self.known.update(zip(others, self.encode_each(others)))
        self.known.update((w, self.known[stem] + self.known[marks]) for w, (stem, marks) in parts.items())
        return [b"".join(map(self.known.__getitem__, words)) + end for words in split]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker: its later tasks find the words of earlier ones."""
    return WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, vocabulary_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode every document, append ``end_id`` and write the ids to files in ``folder``.

    Returns a row for each file: part (files by ascending document ids), path, documents
    and ids. A null or empty text has the end id alone. Documents without an id come
    first; rows that repeat an id stay, by their text. Each attempt of a task writes a file
    of its own, and only files of completed tasks are returned.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary_file)
    end = np.uint32(end_id).tobytes()

    def write(batches):
        part, encoder, out, directory = TaskContext.get().partitionId(), None, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                encoder = word_encoder(shared.value)
                out = open_output(path := f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.tokens")
                out.write(MAGIC)
            ids, values = batch.column("doc_id"), batch.column("text").to_pylist()
            for i, j in slices(values):
                encoded = encoder.encode(values[i:j], end)
                sizes = np.array([len(x) // 4 for x in encoded])
                words, n_words = pack(np.frombuffer(b"".join(encoded), "<u4"), np.cumsum(sizes))
                out.write(words.astype("<u8").tobytes())
                some = ids.slice(i, j - i)
                directory.append(np.stack([some.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64),
                                           some.is_valid().to_numpy(zero_copy_only=False).astype(np.int64), sizes, n_words]))
        if out is not None:
            rows = np.concatenate(directory, axis=1)
            out.write(rows.astype("<i8").tobytes() + np.int64(rows.shape[1]).tobytes() + MAGIC)
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": rows.shape[1], "ids": int(rows[2].sum())}],
                                             pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()),
                                                        ("ids", pa.int64())]))

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, FILE_SCHEMA).collect()  # a row for each file
    return spread(docs.sparkSession, sorted(map(tuple, files)), FILE_SCHEMA)


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    rows, start = [], 0
    for f in files.orderBy("part").collect():
        rows.append((f["path"], start))
        start += f["ids"]

    def read(batches):
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                with open_input(path) as file:
                    size = file.size()
                    count = int(np.frombuffer(file.read_at(8, size - 16), "<i8")[0])
                    found = np.frombuffer(file.read_at(32 * count, size - 16 - 32 * count), "<i8").reshape(4, count)
                    first = base + np.cumsum(found[2]) - found[2]
                    place = np.concatenate([[0], np.cumsum(found[3])])
                    i = 0
                    while i < count:
                        j = max(i + 1, int(np.searchsorted(place, place[i] + 500_000, "right")) - 1)  # about 4 MB of words
                        words = np.frombuffer(file.read_at(int(8 * (place[j] - place[i])), int(8 + 8 * place[i])), "<u8")
                        ids = unpack(words).astype("<u4").tobytes()
                        cut = np.concatenate([[0], 4 * np.cumsum(found[2, i:j])]).tolist()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found[0, i:j], mask=found[1, i:j] == 0), pa.array(first[i:j]), pa.array(found[2, i:j]),
                             pa.array([ids[a:b] for a, b in zip(cut, cut[1:])], pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])
                        i = j

    return spread(spark, rows, "path string, base long").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")

"""Counts, ids and token files against the tokenizers library."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from shelfmart.llm.bpe_codec import decode_documents, encode_documents
from shelfmart.llm.simple8b import pack, unpack
from shelfmart.llm.token_counts import count_tokens
from shelfmart.llm.token_files import WordEncoder, read_token_files, write_token_files
from tests.llm.conftest import odd_texts


def library_ids(path, docs):
    tokenizer = Tokenizer.from_file(path)
    return {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}


def test_counts_are_the_librarys(odd, empty, byte_bpe):
    want, texts = library_ids(byte_bpe, odd), {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    got = count_tokens(odd, byte_bpe, limit=100).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in got} == {
        i: (len(texts[i].encode()), len(ids), len(ids) > 100) for i, ids in want.items()}
    assert len(got) == len(want) and count_tokens(empty, byte_bpe).count() == 0


def test_ids_are_the_librarys_and_decode_to_the_text(odd, empty, byte_bpe):
    want, texts = library_ids(byte_bpe, odd), {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    encoded = encode_documents(odd, byte_bpe)
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()} == want
    assert {r["doc_id"]: r["text"] for r in decode_documents(encoded, byte_bpe).collect()} == texts
    assert decode_documents(encode_documents(empty, byte_bpe), byte_bpe).count() == 0


def test_repeated_rows_and_missing_ids_stay(odd, byte_bpe, word_bpe, scratch):
    doubled = odd.unionByName(odd).selectExpr("if(doc_id % 5 = 0, null, doc_id) doc_id", "text")
    assert count_tokens(doubled, byte_bpe).count() == encode_documents(doubled, byte_bpe).count() == doubled.count()
    read = read_token_files(odd.sparkSession, write_token_files(doubled, word_bpe, scratch, 1))
    assert sorted(map(str, read.select("doc_id").collect())) == sorted(map(str, doubled.select("doc_id").collect()))


def test_token_files_give_back_the_librarys_ids(odd, empty, word_bpe, scratch):
    want, start, got = library_ids(word_bpe, odd), 0, {}
    spark = odd.sparkSession
    for r in read_token_files(spark, write_token_files(odd, word_bpe, scratch + "/a", 7)).collect():
        got[r["doc_id"]] = (r["start"], r["n_tokens"], zlib.crc32(r["ids"]))
    for i in sorted(want):
        ids = np.array([*want[i], 7], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(spark, write_token_files(empty, word_bpe, scratch + "/b", 7)).count() == 0


def test_packed_integers_round_trip():
    rng = np.random.default_rng(0)
    for _ in range(200):
        n = int(rng.integers(0, 400))
        values = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) >> rng.integers(0, 64, n, dtype=np.uint64)
        if rng.random() < 0.5:
            values = rng.integers(0, 2 ** int(rng.integers(1, 20)), n).astype(np.uint64)
        ends = np.sort(np.r_[rng.integers(0, n + 1, 5), n])
        words, counts = pack(values, ends)
        assert (unpack(words) == values).all()
        places, cuts = np.r_[0, np.cumsum(counts)], np.r_[0, ends]
        assert all((unpack(words[a:b]) == values[c:d]).all() for a, b, c, d in zip(places, places[1:], cuts, cuts[1:]))
    assert len(pack(np.arange(3000) % 2, np.array([3000]))[0]) == 50


def test_words_are_encoded_as_in_their_texts(word_bpe, byte_bpe):
    texts = [t or "" for t in odd_texts()] + ["Word, word. WORD .word word., a.b 'S it's 12 1.5 ½ É,é. ΑΣ, ας ǅ x\u0301y."]
    for path, most in ((word_bpe, 1_000_000), (word_bpe, 50), (byte_bpe, 50)):
        with open(path, encoding="utf-8") as f:
            encoder, library = WordEncoder(f.read(), most), Tokenizer.from_file(path)
        library.no_truncation()
        for i in range(0, len(texts), 20):
            got = encoder.encode(texts[i:i + 20], b"")
            assert [np.frombuffer(x, np.uint32).tolist() for x in got] == [
                library.encode(t, add_special_tokens=False).ids for t in texts[i:i + 20]]

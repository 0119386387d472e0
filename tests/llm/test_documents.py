"""Secrets, near-duplicates, fingerprints and source mixing against plain versions."""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfmart.llm import secret_scan, simhash, sketches, source_mix
from tests.llm.conftest import make_documents


def made_up_secrets():
    """Credentials made up for the tests."""
    rng = random.Random(5)
    parts = ["token=", "API_KEY: ", "api-key=", 'secret" = "', "passwd:x", "paſſword=abcdefgh", "AKIA" + "A1" * 9, "AKIA" + "B" * 15, "0123456789abcdef" * 2,
             "abcdef" * 3, "token", "=", "abc", " ", "word ", "é", "api_key=token = abcdefg", "zz\n"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)] + [None, "", "plain"]


def plain_findings(text):
    found = []
    for k, (kind, pattern, least) in enumerate([
            ("assign", "(?i)(?a:(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+))", 6),
            ("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)]):
        for m in re.finditer(pattern.replace("(?i)", ""), text, re.I | re.A if kind == "assign" else 0):
            if len(m[2] if kind == "assign" else m[0]) >= least:
                found.append((m.start(), k, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_are_found_once_and_joined_to_every_holder(spark, scratch):
    values = made_up_secrets()
    docs = make_documents(spark, values * 2)
    ledger = scratch + "/ledger"
    want = {i: plain_findings(t or "") for i, t in enumerate(values * 2)}
    for _ in range(2):
        got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.scan_documents(docs, ledger).collect()}
        assert got == want
    scanned = spark.read.parquet(ledger)
    assert scanned.count() == len({t or "" for t in values})  # neither copies nor the second run were scanned
    more = make_documents(spark, [*values, "token=brandnew"])
    secret_scan.scan_documents(more, ledger).count()
    assert spark.read.parquet(ledger).count() == scanned.select("blob").distinct().count() + 1
    secret_scan.scan_documents(more, ledger, rules="next").count()
    assert spark.read.parquet(ledger).filter("rules = 'next'").count() == len({t or "" for t in [*values, "token=brandnew"]})


def test_masked_documents_keep_all_other_text(spark, scratch):
    values = made_up_secrets()
    docs = make_documents(spark, values)
    got = secret_scan.redact_documents(docs, scratch + "/ledger")
    assert got.columns == docs.columns and got.schema.simpleString() == docs.schema.simpleString()
    for r in got.collect():
        text, spans = values[r["doc_id"]], plain_findings(values[r["doc_id"]] or "")
        if text is None:
            assert r["text"] is None
            continue
        hidden, out, at = set(), "", 0
        for _, a, b in spans:
            if a >= at:
                out += text[at:a] + "[SECRET]"
            at = max(at, b)
            hidden.update(range(a, b))
        assert r["text"] == out + text[at:] and r["n_chars"] == len(r["text"])
        assert "".join(c for i, c in enumerate(text) if i not in hidden) == r["text"].replace("[SECRET]", "")


def plain_simhash(text, width=3):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    runs = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(prints, distance):
    parent = {i: i for i in prints}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance and find(a) != find(b):
                parent[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in prints}


def test_near_duplicates_are_those_of_all_pairs(odd, empty):
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    assert {i: r["simhash"] % 2**64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == groups_by_pairs(prints, 2)
    kept = simhash.keep_one_of_each(odd.unionByName(odd))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups_by_pairs(prints, 2).values()))
    assert simhash.near_duplicates(empty).count() == simhash.keep_one_of_each(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprints_link_at_every_distance(spark, distance):
    rng = random.Random(distance)
    prints = {}
    for i in range(40):
        prints[5 * i] = rng.getrandbits(64)
        for k in range(1, 5):
            prints[5 * i + k] = prints[5 * i + k - 1] ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
    nodes = spark.createDataFrame([(p - 2**64 if p >> 63 else p, i) for i, p in prints.items()], "simhash long, node long")
    links = [tuple(r) for r in simhash.near_links(nodes, distance).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in links)
    joined = defaultdict(set)
    for a, b in links:
        joined[a].add(b), joined[b].add(a)
    for i, first in groups_by_pairs(prints, distance).items():
        seen, todo = {i}, [i]
        while todo:
            new = joined[todo.pop()] - seen
            seen |= new
            todo += new
        assert min(seen) == first


def test_sketches_estimate_overlap(spark, odd):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(5000)]
    base = rng.choices(words, k=3000)
    rows = [(" ".join(base), " ".join(base[:cut] + rng.choices(words, k=3000 - cut))) for cut in (0, 600, 1500, 2700, 3000)]
    a, b = (sketches.sketch(F.col(c)) for c in "ab")
    got = spark.createDataFrame(rows, "a string, b string").select(
        sketches.resemblance(a, b).alias("r"), sketches.containment(a, b).alias("c"), sketches.distinct_shingles(a).alias("n"),
        (sketches.merge(a, b) == sketches.merge(b, a)).alias("same")).collect()
    for r, (x, y) in zip(got, rows):
        x, y = ({tuple(t.split()[i:i + 5]) for i in range(2996)} for t in (x, y))
        assert abs(r["r"] - len(x & y) / len(x | y)) < 0.13 and abs(r["c"] - len(x & y) / len(x)) < 0.25 and r["same"]
        assert abs(r["n"] / len(x) - 1) < 0.3
    same = odd.select(sketches.sketch(F.col("text")).alias("s")).select(sketches.resemblance(F.col("s"), F.col("s")).alias("r"), "s")
    assert {r["r"] for r in same.collect()} == {1.0}


def test_mix_meets_its_targets_and_keeps_expectations(spark, empty):
    rng = random.Random(2)
    texts = [" ".join(["w"] * int(rng.paretovariate(1.2) * 5 + 1)) if i % 50 else None for i in range(12_000)]
    texts = [t if t is None or len(t) < 4000 else t[:4000] for t in texts]
    docs = make_documents(spark, texts, sources=["big"] * 17 + ["a", "b", None])
    rows = source_mix.mix_sources(docs).collect()
    assert rows and sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(7)).collect())
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, sizes, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        s = source[r["doc_id"]]
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
        sizes[s] += r["size"]
        target[s], largest[s] = r["target"], max(largest[s], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in sizes)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1
    assert target["a"] == 3 * sizes["a"] and target["b"] == pytest.approx(min(3 * sizes["b"], 2 * target["big"]))
    out = source_mix.take_mix(docs)
    assert out.columns == docs.columns and out.count() == sum(r["copies"] for r in rows)
    assert source_mix.mix_sources(empty).count() == source_mix.take_mix(empty).count() == 0


def test_pairing_gives_each_document_its_own_chance():
    import numpy as np
    size, part = np.array([3, 5, 8, 13, 2, 9.0]), np.array([0.2, 0.5, 0.7, 0.4, 0.9, 0.3])
    mean = np.mean([source_mix.settle(size, part, s)[0] for s in range(4000)], axis=0)
    assert np.abs(mean - part).max() < 0.04


def test_mix_meets_its_targets_with_repeated_rows_and_missing_ids(spark):
    # Made up: a source of copies of one row, one without ids, and one of single documents.
    rows = [(1, "ten " * 10, "copies")] * 300 + [(None, "ten " * 10, "none")] * 300 + [(i, "ten " * 10, "z") for i in range(2, 302)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix_sources(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.count("size").alias("n")).collect()
    assert sum(r["n"] for r in found) == 900
    got = {r["target"]: r["taken"] for r in found}
    assert len(got) == 3 and all(abs(target - taken) <= 6 for target, taken in got.items())
    out = source_mix.take_mix(docs).groupBy("source").count().collect()
    assert sorted(10 * r["count"] for r in out) == sorted(got.values())


def test_column_names_of_other_steps_stay(spark, scratch):
    names = ["copies", "_copy", "nth", "doc", "held", "key", "extra", "_spans", "_blob", "blob", "spans"]
    # A credential made up for the test.
    docs = spark.createDataFrame([(i, f"token=madeup{i} " * 3, "en", "a", 0, *names) for i in range(20)],
                                 ["doc_id", "text", "lang", "source", "n_chars", *names])
    mixed = source_mix.take_mix(docs)
    hidden = secret_scan.redact_documents(docs, scratch + "/ledger")
    for out in (mixed, hidden):
        assert out.columns == docs.columns and [tuple(r) for r in out.select(*names).distinct().collect()] == [tuple(names)]
    assert mixed.count() == hidden.count() == 20 and hidden.filter("text like '%madeup%' or n_chars = 0").count() == 0

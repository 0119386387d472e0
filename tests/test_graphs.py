"""Graph operators against brute-force walks on small random graphs."""

import random

from pyspark.sql import functions as F

from shelfmart.operators.graphs import connected_components, resolve_roots, subtree_totals


def brute_roots(nodes):
    """nodes: key -> (id, parent value or None). Walk each node as the definition says."""
    out = {}
    for k in nodes:
        seen, path, cur = set(), [], k
        while True:
            seen.add(cur)
            path.append(cur)
            pv = nodes[cur][1]
            if pv is None:
                out[k] = (nodes[cur][0], len(path) - 1, "root")
                break
            if pv not in nodes:
                out[k] = (nodes[cur][0], len(path) - 1, "dangling")
                break
            if pv in seen:
                cyc = path[path.index(pv):]
                best = min(cyc, key=lambda n: (nodes[n][0], n))
                out[k] = (nodes[best][0], path.index(best), "cycle")
                break
            cur = pv
    return out


def random_forest_with_cycles(seed, n=60):
    rnd = random.Random(seed)
    keys = [f"K{i}" for i in range(n)]
    nodes = {}
    for i, k in enumerate(keys):
        r = rnd.random()
        if r < 0.15:
            pv = None
        elif r < 0.22:
            pv = f"X{i}"
        else:
            pv = rnd.choice(keys)
        nodes[k] = (rnd.randint(1, 40), pv)
    nodes["K0"] = (5, "K1")
    nodes["K1"] = (3, "K2")
    nodes["K2"] = (9, "K0")
    return nodes


def test_resolve_roots_matches_walks(spark):
    for seed in (1, 2, 3):
        nodes = random_forest_with_cycles(seed)
        df = spark.createDataFrame([(k, v[0], v[1]) for k, v in nodes.items()], "k string, id bigint, pv string")
        got = {r.k: (r.root_id, r.depth, r.end_kind) for r in resolve_roots(df).collect()}
        assert got == brute_roots(nodes)


def test_subtree_totals_match_walks_up_the_tree(spark):
    rnd = random.Random(5)
    forest = {i: (rnd.randrange(i) if i and rnd.random() < 0.8 else None) for i in range(80)}
    chain = {1000 + i: 999 + i if i else None for i in range(300)}
    parent = forest | chain
    want = {k: [k, 0] for k in parent}
    for node in parent:
        up = parent[node]
        while up is not None:
            want[up][0] += node
            want[up][1] += 1
            up = parent[up]
    values = spark.createDataFrame([(str(k), k) for k in parent], "k string, value long").select(
        "k", F.col("value").cast("decimal(38,2)").alias("value"))
    links = spark.createDataFrame([(str(c), str(p)) for c, p in parent.items() if p is not None], "child string, parent string")
    got = {int(r.k): [int(r.total), r.descendants] for r in subtree_totals(values, links).collect()}
    assert got == want


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(9)
    edges = []
    for site in ("A", "B"):
        for _ in range(120):
            a, b = rnd.randrange(200), rnd.randrange(200)
            edges.append((site, a, b))
    # a long chain needs many label-propagation steps but few star rounds
    edges += [("A", 1000 + i, 1001 + i) for i in range(40)]
    df = spark.createDataFrame(edges, "g string, a bigint, b bigint")
    got = {(r.g, r.node): r.component for r in connected_components(df, "g").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, a, b in edges:
        ra, rb = find((g, a)), find((g, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for g, a, b in edges:
        for n in (a, b):
            want[(g, n)] = find((g, n))[1]
    assert got == want

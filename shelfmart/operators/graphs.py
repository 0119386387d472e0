"""Iterative graph operators on DataFrames: root resolution of parent pointers by
pointer jumping, subtree totals of a forest, and connected components by the
alternating large-star / small-star rounds of Kiveris et al. (2014).

Each round is a few joins and aggregations over the whole node or edge set, with
a count to test convergence; lineage is cut with ``checkpoint()`` so plans stay
small however many rounds run. The session needs a checkpoint directory on a
shared file system.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _jump_until_settled(state: DataFrame) -> DataFrame:
    """Pointer jumping towards settled nodes.

    ``state`` columns: k (node), kind (NULL while unsettled), ptr (node reached
    after ``steps`` parent steps), steps, root_id, depth. An unsettled node whose
    pointer reaches a settled node settles with that node's kind and root, and a
    depth of its own steps plus the settled node's depth; otherwise it jumps to
    its pointer's pointer, doubling its reach. When a round settles nothing, the
    nodes left lead into cycles.
    """
    state = _cut(state)
    left = state.filter(F.col("kind").isNull()).count()
    while left:
        t = state.select(F.col("k").alias("_t_k"), F.col("kind").alias("_t_kind"), F.col("ptr").alias("_t_ptr"),
                         F.col("steps").alias("_t_steps"), F.col("root_id").alias("_t_root"),
                         F.col("depth").alias("_t_depth"))
        todo = state.filter(F.col("kind").isNull())
        j = todo.join(t, todo["ptr"] == t["_t_k"], "left")
        settled = F.col("_t_kind").isNotNull()
        moved = j.select(
            "k", "id", F.col("_t_kind").alias("kind"),
            F.when(~settled, F.col("_t_ptr")).alias("ptr"),
            F.when(~settled, F.col("steps") + F.col("_t_steps")).otherwise(F.col("steps")).alias("steps"),
            F.when(settled, F.col("_t_root")).alias("root_id"),
            F.when(settled, F.col("steps") + F.col("_t_depth")).alias("depth"))
        state = _cut(state.filter(F.col("kind").isNotNull()).unionByName(moved))
        now = state.filter(F.col("kind").isNull()).count()
        if now == left:
            break
        left = now
    return state


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow parent pointers to the end of each node's path.

    ``nodes``: k (unique node key), id (bigint), pv (parent key or NULL). A node
    ends at a root (no parent value), a dangling value (naming no node; the holder
    is the end) or a cycle (the end is the smallest id on the cycle, reached by
    walking the path). Returns k, root_id, depth, end_kind and on_cycle.
    """
    keys = nodes.select(F.col("k").alias("_pk"))
    e = nodes.join(keys, nodes["pv"] == keys["_pk"], "left")
    has_parent = F.col("_pk").isNotNull()
    parent = _cut(e.select("k", "id", F.when(has_parent, F.col("pv")).alias("f")))
    state = e.select(
        "k", "id",
        F.when(F.col("pv").isNull(), F.lit("root")).when(~has_parent, F.lit("dangling")).alias("kind"),
        F.when(has_parent, F.col("pv")).alias("ptr"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).alias("steps"),
        F.when(~has_parent, F.col("id")).alias("root_id"),
        F.when(~has_parent, F.lit(0)).alias("depth"))
    state = _jump_until_settled(state)
    cyc_bound = state.filter(F.col("kind").isNull()).select("k")
    n_left = cyc_bound.count()
    on_cycle = None
    if n_left:
        rounds = max(1, math.ceil(math.log2(n_left + 1)) + 1)
        u = parent.join(cyc_bound, "k", "left_semi")
        # f^(2^rounds) of every cycle-bound node lies on its cycle, and every cycle node is such an image.
        ptr = _cut(u.select("k", F.col("f").alias("p")))
        for _ in range(rounds):
            nxt = ptr.select(F.col("k").alias("_n_k"), F.col("p").alias("_n_p"))
            ptr = _cut(ptr.join(nxt, ptr["p"] == nxt["_n_k"]).select("k", F.col("_n_p").alias("p")))
        members = ptr.select(F.col("p").alias("k")).distinct()
        # Smallest (id, key) on each cycle and the steps to reach it, by doubling a window of visited nodes.
        c = u.join(members, "k", "left_semi")
        win = _cut(c.select("k", F.col("f").alias("p"), F.lit(1).alias("span"),
                            F.struct(F.col("id").alias("id"), F.col("k").alias("key"), F.lit(0).alias("dist")).alias("best")))
        for _ in range(rounds):
            t = win.select(F.col("k").alias("_t_k"), F.col("p").alias("_t_p"), F.col("best").alias("_t_best"))
            j = win.join(t, win["p"] == t["_t_k"])
            shifted = F.struct(F.col("_t_best.id").alias("id"), F.col("_t_best.key").alias("key"),
                               (F.col("_t_best.dist") + F.col("span")).alias("dist"))
            win = _cut(j.select("k", F.col("_t_p").alias("p"), (F.col("span") * 2).alias("span"),
                                F.least(F.col("best"), shifted).alias("best")))
        cycle_state = win.join(c.select("k", "id"), "k").select(
            "k", "id", F.lit("cycle").alias("kind"), F.lit(None).cast("string").alias("ptr"),
            F.lit(0).alias("steps"), F.col("best.id").alias("root_id"), F.col("best.dist").alias("depth"))
        tails = u.join(members, "k", "left_anti").select(
            "k", "id", F.lit(None).cast("string").alias("kind"), F.col("f").alias("ptr"), F.lit(1).alias("steps"),
            F.lit(None).cast("bigint").alias("root_id"), F.lit(None).cast("int").alias("depth"))
        resolved = _jump_until_settled(cycle_state.unionByName(tails))
        state = state.filter(F.col("kind").isNotNull()).unionByName(resolved)
        on_cycle = members.withColumn("on_cycle", F.lit(True))
    out = state.select("k", "root_id", F.col("depth").cast("int").alias("depth"), F.col("kind").alias("end_kind"))
    if on_cycle is None:
        return out.withColumn("on_cycle", F.lit(False))
    return out.join(on_cycle, "k", "left").withColumn("on_cycle", F.coalesce(F.col("on_cycle"), F.lit(False)))


def subtree_totals(values: DataFrame, links: DataFrame) -> DataFrame:
    """Total of each forest node's subtree, itself included, and its number of descendants.

    ``values``: k (unique node key), value (decimal); ``links``: (child, parent) without cycles.
    A node first holds its own value. Each round it adds the totals held by the nodes 2^i levels
    below it, which doubles the levels covered, so a tree of depth d takes log2(d) rounds.
    """
    money = values.schema["value"].dataType
    state = _cut(values.join(links.select(F.col("child").alias("k"), F.col("parent").alias("up")), "k", "left")
                 .select("k", "up", F.col("value").alias("total"), F.lit(1).cast("bigint").alias("nodes")))
    while not state.filter(F.col("up").isNotNull()).isEmpty():
        below = state.filter(F.col("up").isNotNull()).groupBy(F.col("up").alias("k")).agg(
            F.sum("total").alias("_total"), F.sum("nodes").alias("_nodes"))
        above = state.select(F.col("k").alias("up"), F.col("up").alias("_next"))
        state = _cut(state.join(above, "up", "left").join(below, "k", "left").select(
            "k", F.col("_next").alias("up"),
            (F.col("total") + F.coalesce(F.col("_total"), F.lit(0))).cast(money).alias("total"),
            (F.col("nodes") + F.coalesce(F.col("_nodes"), F.lit(0))).alias("nodes")))
    return state.select("k", "total", (F.col("nodes") - 1).alias("descendants"))


def connected_components(edges: DataFrame, group_col: str) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``edges``: group_col, a, b (bigint nodes); components never cross groups.
    Alternates large-star and small-star rounds until the edge set is a set of
    stars, each leaf pointing at its component's minimum.
    """
    g = group_col
    both = edges.select(g, "a", "b").unionByName(edges.select(g, F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = _cut(both.select(g, F.col("a").alias("node")).distinct())
    e = _cut(both.filter(F.col("a") != F.col("b")).distinct())
    while True:
        # Large star: every larger neighbour of u is linked to the smallest of u's closed neighbourhood.
        sym = e.unionByName(e.select(g, F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        mins = sym.groupBy(g, "a").agg(F.least(F.min("b"), F.col("a")).alias("_m"))
        large = sym.join(mins, [g, "a"]).filter(F.col("b") > F.col("a")).select(g, F.col("b").alias("a"),
                                                                                 F.col("_m").alias("b"))
        large = _cut(large.filter(F.col("a") != F.col("b")).distinct())
        # Small star: u and its smaller neighbours are linked to the smallest of them.
        down = large.select(g, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        mins = down.groupBy(g, "a").agg(F.least(F.min("b"), F.col("a")).alias("_m"))
        members = down.unionByName(down.select(g, "a", F.col("a").alias("b")))
        small = members.join(mins, [g, "a"]).select(g, F.col("b").alias("a"), F.col("_m").alias("b"))
        e = _cut(small.filter(F.col("a") != F.col("b")).distinct())
        per_src = e.groupBy(g, "a").agg(F.countDistinct("b").alias("_targets"))
        multi = per_src.filter(F.col("_targets") > 1).limit(1).count()
        chained = e.join(e.select(g, F.col("a").alias("b")).distinct(), [g, "b"], "left_semi").limit(1).count()
        if multi == 0 and chained == 0:
            break
    label = e.groupBy(g, "a").agg(F.min("b").alias("_label"))
    out = nodes.join(label, (nodes[g] == label[g]) & (nodes["node"] == label["a"]), "left").select(
        nodes[g], nodes["node"], F.coalesce(F.col("_label"), nodes["node"]).alias("component"))
    return out

"""Frequent-items summaries (Misra–Gries) that merge across partitions.

Each partition keeps at most ``k`` counters per group: it adds each batch of rows per
item, then subtracts the (k+1)-th largest count from every counter and drops the
non-positive ones. Summaries merge by adding counters per item (a distributed
aggregation) and reducing once more; every reduction removes at least (k+1)
times what it subtracts, so an item's estimate undercounts by at most
N / (k + 1) for a group holding N units (Agarwal et al., "Mergeable summaries", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.operators.ranking import top_k_with_ties
from shelfmart.session import shared_dir


def _reduce(counts: pd.DataFrame, group: str, item: str, weight: str, k: int) -> pd.DataFrame:
    out = []
    for _, g in counts.groupby(group, sort=False, dropna=False):
        if len(g) > k:
            cut = g[weight].nlargest(k + 1).iloc[-1]
            g = g.assign(**{weight: g[weight] - cut})
            g = g[g[weight] > 0]
        out.append(g)
    return pd.concat(out) if out else counts.iloc[0:0]


def frequent_items(df: DataFrame, group: str, item: str, weight: str, k: int) -> DataFrame:
    """Misra–Gries estimates of per-group item weights, at most k items per group.

    Returns (group, item, est, total) with exact − N/(k+1) ≤ est ≤ exact; total is N, the
    exact weight of the whole group, which the summaries carry along.
    """
    schema = T.StructType([df.schema[group], T.StructField(item, df.schema[item].dataType), T.StructField("est", T.LongType()),
                           T.StructField("total", T.LongType())])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = totals = None
        for batch in batches:
            if len(batch):
                summed = pd.concat([counters, batch]).groupby([group, item], dropna=False, sort=False)[weight].sum()
                counters = _reduce(summed.reset_index(), group, item, weight, k)
                totals = pd.concat([totals, batch[[group, weight]]]).groupby(group, dropna=False)[weight].sum().reset_index()
        if counters is not None:
            yield counters.rename(columns={weight: "est"}).astype({"est": "int64"}).assign(total=0)
            yield totals.rename(columns={weight: "total"}).assign(**{item: None, "est": 0})[[group, item, "est", "total"]]

    local = df.select(group, item, F.col(weight).cast("long").alias(weight)).filter(F.col(weight).isNotNull())
    local = local.mapInPandas(per_partition, schema)
    merged = local.groupBy(group, item).agg(F.sum("est").alias("est"), F.sum("total").alias("total"))
    shared_dir(df.sparkSession)  # the summaries are small, and three steps read them
    merged = merged.checkpoint()
    # Final reduction: subtract each group's (k+1)-th largest merged counter.
    cutoff = top_k_with_ties(merged, [group], "est", k + 1, id_cols=[item]).groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("est").alias("_cut"))
    totals = merged.groupBy(group).agg(F.sum("total").alias("total"))
    j = merged.drop("total").join(cutoff, group, "left").join(totals, group, "left")
    over = F.col("_n") > k
    est = F.when(over, F.col("est") - F.col("_cut")).otherwise(F.col("est"))
    return j.select(group, item, est.cast("long").alias("est"), "total").filter(F.col("est") > 0)

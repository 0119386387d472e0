"""Top-k with ties, and the exact median, without gathering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: list[str], value_col: str, k: int, rank_col: str = "rank",
                    buckets: int = 64, id_cols: list[str] | None = None) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater value) is ≤ k.

    A plain window over a group puts all of a hot group's rows in one task. Here
    rows are first ranked inside (group, bucket) slices, where a bucket is a hash
    of ``id_cols``; any row of the global top-k is in the top-k of its slice, and
    every row above it is too, so ranking the surviving candidates again per group
    is exact. The second window sees at most buckets × k rows (plus ties) per group.
    """
    ids = id_cols or [c for c in df.columns if c not in group_cols and c != value_col]
    slice_col = "_topk_bucket"
    sliced = df.withColumn(slice_col, F.pmod(F.xxhash64(*[F.col(c) for c in ids]), F.lit(buckets)))
    w_local = Window.partitionBy(*group_cols, slice_col).orderBy(F.col(value_col).desc())
    cand = sliced.withColumn("_local_rank", F.rank().over(w_local)).filter(F.col("_local_rank") <= k).drop(
        "_local_rank", slice_col)
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return cand.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)


def middle_values(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """The two middle values per group, ``low`` and ``high``; they are one and the same for an odd count.

    Equal values are counted first. Running totals of the counts, in a sort that can
    spill, then tell which values lie in the middle, so no group has to fit in memory.
    """
    counted = values.groupBy(*group_cols, value_col).agg(F.count(value_col).alias("_freq"))
    group = Window.partitionBy(*group_cols)
    ranked = counted.withColumn("_upto", F.sum("_freq").over(group.orderBy(value_col))).withColumn(
        "_n", F.sum("_freq").over(group))

    def value_at(rank: Column) -> Column:
        held = (F.col("_upto") - F.col("_freq") < rank) & (rank <= F.col("_upto"))
        return F.max(F.when(held, F.col(value_col)))

    return ranked.groupBy(*group_cols).agg(value_at(F.floor((F.col("_n") + 1) / 2)).alias("low"),
                                           value_at(F.floor(F.col("_n") / 2) + 1).alias("high"))


def exact_median(values: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    middle = (F.col("low").cast("double") + F.col("high").cast("double")) / 2
    return middle_values(values, group_cols, value_col).select(*group_cols, middle.alias(out_col))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is NULL or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))

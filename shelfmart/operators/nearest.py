"""Nearest values of another table, without a sort of a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 16  # bins per doubling of the value


def nearest_values(points: DataFrame, values: DataFrame, keys: list[str], value_col: str, out_col: str = "nearest") -> DataFrame:
    """For each distinct point, the nearest values of its group: one row, or two at the same distance.

    Both tables hold ``keys`` and a positive ``value_col``. Points of groups without values have no row.
    Values are cut into bins by size. A neighbour is looked for in the point's own bin; where
    that has none on one side, the bins' largest and smallest values tell it, a few hundred rows a group.
    """
    size = F.floor(F.log2(F.col(value_col).cast("double")) * STEPS).alias("_bin")
    rows = points.select(*keys, value_col, size, F.lit(True).alias("_point")).unionByName(
        values.select(*keys, value_col, size, F.lit(False).alias("_point"))).distinct()
    held = F.when(~F.col("_point"), F.col(value_col))
    bins = rows.groupBy(*keys, "_bin").agg(F.min(held).alias("_min"), F.max(held).alias("_max"))
    group = Window.partitionBy(*keys).orderBy("_bin")
    bins = bins.select(*keys, "_bin",
                       F.last("_max", True).over(group.rowsBetween(Window.unboundedPreceding, -1)).alias("_lower"),
                       F.first("_min", True).over(group.rowsBetween(1, Window.unboundedFollowing)).alias("_upper"))
    inside = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    below = F.last(held, True).over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.last(held, True).over(Window.partitionBy(*keys, "_bin").orderBy(F.col(value_col).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumns({"_below": below, "_above": above}).filter("_point").join(bins, [*keys, "_bin"]).withColumns({
        "_below": F.coalesce("_below", "_lower"), "_above": F.coalesce("_above", "_upper")})
    down, up = F.col(value_col) - F.col("_below"), F.col("_above") - F.col(value_col)
    near = F.array_distinct(F.array_compact(F.array(
        F.when(F.coalesce(down <= up, F.lit(True)), F.col("_below")), F.when(F.coalesce(up <= down, F.lit(True)), F.col("_above")))))
    return found.select(*keys, value_col, F.explode(near).alias(out_col))

"""Curves per key: binned means and piecewise-linear lookup.

Fits work on a long table of (key..., x, y) pairs and return *knots*
(key..., kx, ky); ``interpolate`` evaluates knots at query points.  Every
step is a DataFrame plan keyed by the fit key, so many keys (position group
x target year) are fitted in the same jobs.  ``lowess`` returns knots too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.plans.linkage import equal_frequency_bins
from draftlens.session import materialize


def binned_knots(pairs: DataFrame, keys: list[str], x: str, y: str, bins: int = 12) -> DataFrame:
    """Equal-frequency bins of the pairs ordered by (x, y); knot = (median x, mean y).

    Knots with equal x are merged (y averaged).  The rows' positions, which
    give the bins, also tell the middle rows, so no task holds a whole bin.
    ``x`` has no nulls.
    """
    df = pairs.select(*keys, F.col(x).alias("_x"), F.col(y).alias("_y"))
    df = equal_frequency_bins(df, keys, [F.col("_x"), F.col("_y")], bins, "_bin", middle="_middle")
    median = F.sum(F.when(F.col("_middle") > 0, F.col("_middle") * F.col("_x")))
    per_bin = df.groupBy(*keys, "_bin").agg(median.alias("kx"), F.avg("_y").alias("_ky"))
    return per_bin.groupBy(*keys, "kx").agg(F.avg("_ky").alias("ky"))


def interpolate(points: DataFrame, knots: DataFrame, keys: list[str], x: str, out: str) -> DataFrame:
    """Linear interpolation of knots at ``points[x]``; null outside [first, last] knot or for null x.

    An as-of lookup: knots and points are stacked and ordered by x per key, and
    each point takes the last knot at or below it and the next one (linear, no
    range join).  The sorted rows are cut into ranges, and each range knows the
    nearest knots of those before and after it, so the rows of one key are
    spread over many tasks.
    """
    knot_rows = knots.select(*keys, F.col("kx").alias("_v"), F.lit(0).alias("_t"), F.col("ky").alias("_ky"))
    stacked = points.withColumns({"_v": F.col(x), "_t": F.lit(1)}).unionByName(knot_rows, allowMissingColumns=True)
    order = [F.col("_v").asc_nulls_first(), F.col("_t")]
    ranges = materialize(stacked.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "curve-points")
    at = F.when(F.col("_t") == 0, F.col("_v"))
    ends = (ranges.groupBy(*keys, "_range").agg(F.max(at).alias("_x0"), F.max_by("_ky", at).alias("_y0"), F.min(at).alias("_x1"), F.min_by("_ky", at).alias("_y1"))
            .select(*keys, "_range", *[F.when(F.col("_x0").isNotNull(), F.struct(F.col(v).alias("x"), F.col(w).alias("y"))).alias(name)
                                       for v, w, name in (("_x0", "_y0", "_last"), ("_x1", "_y1", "_first"))]))
    by_range = Window.partitionBy(*keys).orderBy("_range")
    before = F.last("_last", ignorenulls=True).over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("_first", ignorenulls=True).over(by_range.rowsBetween(1, Window.unboundedFollowing))
    ends = ends.select(*keys, "_range", before.alias("_before"), after.alias("_after"))
    knot = F.when(F.col("_t") == 0, F.struct(F.col("_v").alias("x"), F.col("_ky").alias("y")))
    own = Window.partitionBy(*keys, "_range").orderBy(*order)
    group = ", ".join(f"`{c}`" for c in [*keys, "_range"])
    following = F.expr(f"lead(_knot) ignore nulls over (partition by {group} order by _v asc nulls first, _t)")
    stacked = (ranges.withColumn("_knot", knot)
               .withColumns({"_low": F.last("_knot", ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "_high": following})
               .where(F.col("_t") == 1).join(ends, [*keys, "_range"], "left"))
    low, high = F.coalesce("_low", "_before"), F.coalesce("_high", "_after")
    xv = F.col("_v")
    value = (F.when(xv.isNull() | low.isNull(), F.lit(None).cast("double"))
             .when(xv == low["x"], low["y"])
             .when(high.isNull(), F.lit(None).cast("double"))
             .otherwise(low["y"] + (xv - low["x"]) * (high["y"] - low["y"]) / (high["x"] - low["x"])))
    return stacked.withColumn(out, value).drop("_v", "_t", "_ky", "_knot", "_range", "_low", "_high", "_before", "_after")


def interpolate_few(points: DataFrame, knots: DataFrame, keys: list[str], x: str, out: str) -> DataFrame:
    """``interpolate`` for curves with few knots per key (binned curves: at most ``bins``).

    There are at most bins x keys segments, so adaptive execution can match
    each point to them in a hash join with a range filter, without a sort of
    the points.
    """
    kw = Window.partitionBy(*keys).orderBy("kx")
    segs = knots.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("kx").alias("_x0"),
                        F.col("ky").alias("_y0"), F.lead("kx").over(kw).alias("_x1"),
                        F.lead("ky").over(kw).alias("_y1"))
    xv = F.col(x)
    cond = None
    for k in keys:
        term = F.col(k) == F.col(f"_k_{k}")
        cond = term if cond is None else cond & term
    cond = cond & (xv >= F.col("_x0")) & ((xv < F.col("_x1")) | (F.col("_x1").isNull() & (xv == F.col("_x0"))))
    joined = points.join(segs, cond, "left")
    value = (F.when(F.col("_x0").isNull(), F.lit(None).cast("double"))
             .when(xv == F.col("_x0"), F.col("_y0"))
             .otherwise(F.col("_y0") + (xv - F.col("_x0")) * (F.col("_y1") - F.col("_y0"))
                        / (F.col("_x1") - F.col("_x0"))))
    return joined.withColumn(out, value).drop(*[f"_k_{k}" for k in keys], "_x0", "_y0", "_x1", "_y1")

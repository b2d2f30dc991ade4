"""Rankings and rank-based percentiles within groups, exact quantiles and positions.

A plain ``rank().over(Window.partitionBy(year))`` sends every row of a year
to one task.  Here the rows are first reduced to distinct values with their
counts, so many ties cost nothing, and the values are numbered over ranges
(:func:`numbered`), so a group with many of them is spread over many tasks.
The ranks are joined back on group and value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.session import materialize


def rank_within(df: DataFrame, by: list[str], value: str, rank_col: str, *,
                method: str = "dense", ascending: bool = True,
                max_col: str | None = None, max_value_col: str | None = None) -> DataFrame:
    """Add ``rank_col``: rank of ``value`` within ``by`` (null groups are groups).

    method ``dense`` gives 1,1,2; ``min`` gives 1,1,3.  Rows with a null
    value get a null rank.  ``max_col`` (optional) receives the largest
    rank of the group on every row of it, null if no row has a value;
    ``max_value_col`` the largest non-null value of the group.
    """
    if method not in ("dense", "min"):
        raise ValueError(f"unknown rank method {method!r}")
    group, v = F.struct(*by), F.col("_rk_v")
    values = df.groupBy(group.alias("_rk_group"), F.col(value).alias("_rk_v")).agg(F.count(F.lit(1)).alias("_rk_n"))
    order = v.asc_nulls_last() if ascending else v.desc_nulls_last()
    values = numbered(values, ["_rk_group"], [order], "_rk_before", "_rk_all", weight="_rk_n" if method == "min" else None)
    values = values.select("_rk_group", "_rk_v", F.when(v.isNotNull(), F.col("_rk_before") + 1).alias(rank_col))
    tops = {max_col: F.max(rank_col), max_value_col: F.max("_rk_v")}
    tops = [top.alias(name) for name, top in tops.items() if name]
    if tops:
        values = values.join(values.groupBy("_rk_group").agg(*tops), "_rk_group")
    same = (group == values["_rk_group"]) & df[value].eqNullSafe(values["_rk_v"])
    return df.join(values, same, "left").drop("_rk_group", "_rk_v")


def percentile_from_rank(rank: Column, n: Column, *, small: str = "zero") -> Column:
    """``1 - (rank-1)/(n-1)`` clipped to [0, 1]; null rank gives null.

    ``small`` decides all rows of partitions with n <= 1 or null: ``zero`` gives 0, ``null`` gives null.
    """
    pct = F.least(F.greatest(1 - F.try_divide(rank - 1, n - 1), F.lit(0.0)), F.lit(1.0))
    small_value = F.lit(0.0) if small == "zero" else F.lit(None).cast("double")
    return F.when(n.isNull() | (n <= 1), small_value).when(rank.isNotNull(), pct)


def numbered(df: DataFrame, by: list[str], order: list[str | Column], out: str, total: str, made: list[str] | None = None,
             weight: str | None = None) -> DataFrame:
    """Add ``out``, the 0-based position within ``by`` under ``order``, and ``total``, the rows of the group.

    With ``weight``, both are sums of that column instead of numbers of rows.
    Rows are range-partitioned by group and order and written with the number
    of their range.  Positions are counted within a range and the sizes of
    the ranges before it are added, so a group of any size is spread over
    many tasks.  Rows that are equal in ``order`` may take each other's place;
    rows with a null in ``by`` are left out.  The path written is added to ``made``.
    """
    ranges = df.dropna(subset=by).repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "ranges", made)
    group, counted = Window.partitionBy(*by), F.col(weight) if weight else F.lit(1)
    size = F.sum("_size").over(group.orderBy("_range"))
    starts = (ranges.groupBy(*by, "_range").agg(F.sum(counted).alias("_size"))
              .select(*by, "_range", (size - F.col("_size")).alias("_start"), F.sum("_size").over(group).alias(total)))
    own = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranges.withColumn(out, F.sum(counted).over(own) - counted).join(starts, [*by, "_range"])
            .withColumn(out, F.col(out) + F.col("_start")).drop("_range", "_start"))


def _bucket(v: Column) -> Column:
    """An integer that never falls as ``v`` rises, and differs for values 0.1 % apart; NaN is largest."""
    size = F.floor(F.least((F.log2(F.abs(v)) + 1100) * 1024, F.lit(4e6)))
    return F.when(F.isnan(v), F.lit(1 << 40)).when(v == 0, F.lit(0)).when(v > 0, size).otherwise(-size).cast("long")


def exact_quantiles(df: DataFrame, by: list[str], value: str, shares: list[float], out: str) -> DataFrame:
    """(by..., ``out``): the quantiles of the non-null values of each group, interpolated linearly, as an array.

    Values are first counted in narrow buckets.  Only the buckets that hold a
    wanted position are then looked at value by value, so no task gets a whole
    group.  ``df`` is read twice.  Rows with a null in ``by`` are left out.
    """
    values = df.select(*by, F.col(value).cast("double").alias("_v")).dropna(subset=by).where("_v is not null").withColumn("_b", _bucket(F.col("_v")))
    group, earlier = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = values.groupBy(*by, "_b").agg(F.count("*").alias("_size")).select(
        *by, "_b", "_size", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"), F.sum("_size").over(group).alias("_n"))
    places = [(F.col("_n") - 1) * F.lit(share) for share in shares]
    ends = F.array(*[end(place) for place in places for end in (F.floor, F.ceil)])
    wanted = buckets.where(F.exists(ends, lambda i: (i >= F.col("_start")) & (i < F.col("_start") + F.col("_size"))))
    inside = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = values.join(wanted, [*by, "_b"]).groupBy(*by, "_b", "_start", "_n", "_v").agg(F.count("*").alias("_same"))
    near = near.withColumn("_end", F.col("_start") + F.sum("_same").over(inside))
    found = []
    for place in places:
        low, high = (F.max(F.when((i >= F.col("_end") - F.col("_same")) & (i < F.col("_end")), F.col("_v"))) for i in (F.floor(place), F.ceil(place)))
        part = F.max(place - F.floor(place))
        found.append(F.when(part == 0, low).otherwise(low * (1 - part) + high * part))
    return near.groupBy(*by).agg(F.array(*found).alias(out))

"""Row selection per key: best row, latest version, top-k.

``best_row`` uses ``min_by`` over a null-safe ordering struct inside a
grouped aggregate, so duplicates of a hot key are reduced map-side before
the shuffle (a window would put every row of the key into one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def order_key(df: DataFrame, spec: list[tuple[str, str]]) -> Column:
    """An ascending-comparable struct for ``spec`` = [(column, 'asc'|'desc'), ...].

    Nulls always sort last.  'desc' is supported for numeric columns
    (negated); strings are ascending only.
    """
    fields = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, (name, direction) in enumerate(spec):
        c = F.col(name)
        dtype = types[name]
        if direction == "desc":
            if not isinstance(dtype, NumericType):
                raise ValueError(f"descending order needs a numeric column: {name}")
            val = -c.cast("double")
            fill = F.lit(0.0)
        else:
            val = c
            fill = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(F.coalesce(val, fill).alias(f"v{i}"))
    return F.struct(*fields)


def best_row(df: DataFrame, keys: list[str], spec: list[tuple[str, str]],
             extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the first row under ``spec`` (nulls last), all columns kept.

    ``extra`` adds aggregate columns computed over the whole key group.
    """
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    aggs = [F.min_by(row, order_key(df, spec)).alias("_best")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_best." + c).alias(c) for c in rest], *(extra or {}).keys())


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1-based rank column (TakeOrderedAndProject: no full sort)."""
    rows = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_within(df: DataFrame, by: list[str], order: list[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """Top-k per group (row_number <= k); Spark pushes the limit into the window sort."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)

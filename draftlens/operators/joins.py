"""Join helpers: suffixing of clashing columns, null-safe keys, outer joins with coalesced keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_with_suffixes(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = False) -> DataFrame:
    """Join on ``on``; non-key columns present on both sides get the two suffixes.

    The key columns appear once (coalesced, so outer joins keep the key of
    whichever side matched).  ``null_safe`` makes null keys match null keys.
    """
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(f"_r_{c}") if c in on else
            (F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c)) for c in right.columns]
    l2, r2 = left.select(*lsel), right.select(*rsel)
    cond = None
    for k in on:
        term = l2[k].eqNullSafe(r2[f"_r_{k}"]) if null_safe else (l2[k] == r2[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = l2.join(r2, cond, how)
    keys = [F.coalesce(l2[k], r2[f"_r_{k}"]).alias(k) for k in on]
    rest = [c for c in joined.columns if c not in on and not c.startswith("_r_")]
    return joined.select(*keys, *rest)


def full_outer_coalesce(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Full outer join with the shared keys coalesced (rows of either side kept)."""
    return join_with_suffixes(left, right, on, how="full_outer")

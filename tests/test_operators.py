"""Small operators on hand-made rows: ranks, best row, joins, schema helpers, name cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from draftlens.functions import clean_name, depth_rank, fixed_name, letter_code, norm_name
from draftlens.operators.joins import full_outer_coalesce, join_with_suffixes
from draftlens.operators.ranking import exact_quantiles, numbered, percentile_from_rank, rank_within
from draftlens.operators.schema import add_missing_columns, numeric_columns, require_columns, resolve_column
from draftlens.operators.selection import best_row


def test_ranks_with_ties_nulls_and_null_groups(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (1, "a", 5.0), (1, "a", 7.0), (1, None, 3.0), (1, None, None),
                                (2, "a", 1.0)], "y int, g string, v double")
    out = rank_within(df, ["y"], "v", "dense", method="dense", max_col="n")
    out = rank_within(out, ["y"], "v", "minr", method="min", ascending=False)
    out = rank_within(out, ["y", "g"], "v", "grp", method="dense", max_col="gn")
    rows = sorted(out.collect(), key=lambda r: (r.y, r.v if r.v is not None else 99))
    assert [r.dense for r in rows] == [1, 2, 2, 3, None, 1]
    assert [r.minr for r in rows] == [4, 2, 2, 1, None, 1]
    assert [(r.g, r.grp, r.gn) for r in rows][:4] == [(None, 1, 1), ("a", 1, 2), ("a", 1, 2), ("a", 2, 2)]
    pct = out.select(percentile_from_rank(F.col("dense"), F.col("n")).alias("p"),
                     percentile_from_rank(F.col("dense"), F.lit(1), small="null").alias("q")).collect()
    assert all(r.p is None or 0 <= r.p <= 1 for r in pct) and all(r.q is None for r in pct)


def test_best_row_orders_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 1, "b"), ("k", 10.0, 2, "c"), ("k", 10.0, 2, "a"), ("j", None, None, "z")],
                               "key string, m double, r int, t string")
    out = {r.key: r for r in best_row(df, ["key"], [("m", "desc"), ("r", "asc"), ("t", "asc")]).collect()}
    assert (out["k"].m, out["k"].t) == (10.0, "a") and out["j"].t == "z"


def test_join_suffixes_and_null_safe_keys(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (None, "y", 2.0)], "k int, s string, v double")
    b = spark.createDataFrame([(1, 5.0), (None, 6.0), (3, 7.0)], "k int, v double")
    j = join_with_suffixes(a, b, ["k"], "inner", null_safe=True)
    assert sorted(j.columns) == ["k", "s", "v_x", "v_y"] and j.count() == 2
    f = full_outer_coalesce(a, b, ["k"])
    assert sorted(r.k for r in f.collect() if r.k is not None) == [1, 3]


def test_schema_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "Games_G int, POS string, ppr double")
    assert resolve_column(df, ["games_g"]) == "Games_G"
    assert resolve_column(df, ["nope"], pattern=r"^pp") == "ppr"
    assert numeric_columns(df, ["POS", "ppr", "Games_G", "absent"]) == ["ppr", "Games_G"]
    assert add_missing_columns(df, ["ppr", "extra"]).columns[-1] == "extra"
    with pytest.raises(ValueError, match="absent"):
        require_columns(df, ["absent"])


def test_name_functions(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("  T.J. O'Neil Jr.*+ (inj) ",), (None,), ("Éric  Dü-Pont II",)], "n string")
    out = df.select(fixed_name("n").alias("f"), clean_name("n").alias("c"), norm_name("n").alias("m")).collect()
    assert (out[0].f, out[0].c, out[0].m) == ("T.J. O'Neil Jr.", "tj oneil jr", "tj oneil inj")
    assert (out[1].f, out[1].c) == ("", "")
    assert out[2].m == "ric dpont"
    codes = spark.createDataFrame([("WR12",), ("1",), (None,), ("te3",)], "p string").select(
        letter_code("p").alias("a"), letter_code("p", upper=True).alias("b")).collect()
    assert [(r.a, r.b) for r in codes] == [("WR", "WR"), (None, None), (None, None), ("te", "TE")]
    ranks = spark.createDataFrame([(2, "WR1"), (0, "WR3"), (None, "LWR"), (-1, "RB12")], "o int, s string").select(
        depth_rank("o", "s").alias("r")).collect()
    assert [r.r for r in ranks] == [2, 3, None, 12]


def test_percentile_is_zero_on_all_rows_of_a_group_with_one_rank(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", None), ("b", None), ("c", 1.0), ("c", 2.0), ("c", None)], "g string, v double")
    ranked = rank_within(df, ["g"], "v", "r", max_col="n").withColumn("p", percentile_from_rank(F.col("r"), F.col("n")))
    got = sorted(((r.g, r.v, r.r, r.p) for r in ranked.collect()), key=str)
    assert got == sorted([("a", 3.0, 1, 0.0), ("a", None, None, 0.0), ("b", None, None, 0.0), ("c", 1.0, 1, 1.0), ("c", 2.0, 2, 0.0),
                          ("c", None, None, None)], key=str)


@pytest.mark.parametrize("tasks", [1, 32])
def test_positions_do_not_depend_on_the_number_of_ranges(spark, tasks):
    df = spark.range(500).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 501).alias("v"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        rows = numbered(df, ["g"], ["v"], "i", "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for g in range(3):
        own = sorted((r.v, r.i, r.n) for r in rows if r.g == g)
        assert [i for _, i, _ in own] == list(range(len(own))) and {n for _, _, n in own} == {len(own)}


def test_quantiles_interpolate_between_values(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (5, 1, 4, 2)] + [("a", None), ("b", 7.0), ("c", None)], "g string, v double")
    got = {r.g: r.q for r in exact_quantiles(df, ["g"], "v", [0.0, 0.2, 0.5, 1.0], "q").collect()}
    assert got == {"a": pytest.approx([1.0, 1.6, 3.0, 5.0]), "b": [7.0] * 4}


def test_exact_quantiles_of_odd_values(spark):
    # Made-up values of very different sizes, with ties, nulls and infinities.
    import numpy as np
    from draftlens.operators.ranking import exact_quantiles
    draw = np.random.default_rng(5)
    groups = {"a": [*(draw.normal(size=501) * 10.0 ** draw.integers(-9, 9, 501)), None, 0.0, -0.0], "b": [3.0] * 7 + [None], "c": [1.5], "d": [-2.0, 4.0],
              "e": [float("inf"), float("-inf"), 1.0, 5e-324], "f": [None]}
    rows = [(g, v if v is None else float(v)) for g, values in groups.items() for v in values] + [(None, 1.0)]
    shares = [0.0, 0.2, 0.5, 0.81, 1.0]
    found = {r["g"]: r["q"] for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", shares, "q").collect()}
    assert found.keys() == {"a", "b", "c", "d", "e"}
    for g in "abcd":
        assert np.allclose(found[g], np.quantile([v for v in groups[g] if v is not None], shares), rtol=1e-12, atol=0)
    assert found["e"][0] == float("-inf") and found["e"][-1] == float("inf")

"""Curve operators against direct single-machine versions on hand-made and real data."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from draftlens import jobs
from draftlens.operators import lowess
from draftlens.operators.curves import binned_knots, interpolate
from draftlens.operators.lowess import X_MOMENTS, Y_MOMENTS, _Parts, lowess_knots
from lowess_reference import interpolate as np_interp
from lowess_reference import lowess as np_lowess


def _pairs(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["g", "x", "y"]))


@pytest.mark.parametrize("block", [8, 256])
def test_lowess_matches_direct_version_with_ties_and_outliers(spark, block):
    rng = np.random.default_rng(7)
    x = np.round(rng.uniform(1, 200, 120), 1)
    x[10:14] = 55.5  # repeated x values
    y = 20 - 0.08 * x + rng.normal(0, 1.5, 120)
    y[5] = 80.0  # an outlier the robustness rounds must damp
    knots = lowess_knots(_pairs(spark, {"g": "a", "x": x, "y": y}), ["g"], "x", "y", block=block).toPandas()
    xs, fit = np_lowess(x, y)
    ref = pd.DataFrame({"kx": xs, "ref": fit}).drop_duplicates("kx")
    m = knots.merge(ref, on="kx")
    assert len(m) == len(ref) == len(knots)
    assert np.max(np.abs(m.ky - m.ref)) < 1e-9


@pytest.mark.parametrize("block", [300, 4096])
def test_lowess_of_many_points_with_gaps_and_skew(spark, block):
    rng = np.random.default_rng(11)
    x = np.round(np.concatenate([np.exp(rng.normal(3, 1.5, 900)), rng.uniform(9000, 9010, 600)]), 1)
    y = 20 - 0.002 * x + rng.normal(0, 1.5, len(x))
    knots = lowess_knots(_pairs(spark, {"g": "a", "x": x, "y": y}), ["g"], "x", "y", block=block).toPandas()
    ref = pd.DataFrame(dict(zip(("kx", "ref"), np_lowess(x, y)))).drop_duplicates("kx")
    m = knots.merge(ref, on="kx")
    assert len(m) == len(ref) == len(knots)
    assert np.max(np.abs(m.ky - m.ref)) < 1e-8


def test_neighbouring_parts_are_summed_up_once_for_all_points():
    rng = np.random.default_rng(5)
    x, y = np.sort(rng.uniform(0, 50, 1000)), rng.normal(size=1000)
    rows = pd.DataFrame({"_whole": [False], "_size": [1000], "_i": [np.arange(1000)], "_x": [x], "_y": [y], "_trust": [np.full(1000, 0.5)],
                         "_first": [0], "_middle": [25.0], "_half": [25.0], "_moments": [None]})
    parts = _Parts(rows)
    found = parts.merged(2, 9)
    at = parts.points(2, 9)
    z = (x[at] - found[-2]) / found[-1]
    assert len(at) == 7 * 64 and np.isclose(np.abs(z).max(), 1)
    assert np.allclose(found[:X_MOMENTS], [(0.5 * z ** p).sum() for p in range(X_MOMENTS)])
    assert np.allclose(found[X_MOMENTS:X_MOMENTS + Y_MOMENTS], [(0.5 * y[at] * z ** p).sum() for p in range(Y_MOMENTS)])


def test_lowess_keys_are_independent(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, slope in (("a", 1.0), ("b", -2.0)):
        xv = rng.uniform(0, 10, 40)
        rows += [(g, float(a), float(slope * a + rng.normal())) for a in xv]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    knots = lowess_knots(df, ["g"], "x", "y").toPandas()
    for g in ("a", "b"):
        sub = [(a, b) for gg, a, b in rows if gg == g]
        xs, fit = np_lowess(np.array([s[0] for s in sub]), np.array([s[1] for s in sub]))
        got = knots[knots.g == g].sort_values("kx")
        assert np.allclose(got.ky.values, fit, atol=1e-9)


def test_binned_knots_and_interpolation(spark):
    # 30 points, 12 bins: sizes differ by at most one; knot = (median x, mean y)
    x = list(range(1, 31))
    y = [float(v % 7) for v in x]
    df = spark.createDataFrame([("a", float(a), b) for a, b in zip(x, y)], "g string, x double, y double")
    knots = binned_knots(df, ["g"], "x", "y", bins=12).toPandas().sort_values("kx")
    n, q = 30, 12
    bins = [max(1, math.ceil((i - 1) * q / (n - 1))) for i in range(1, n + 1)]
    ref = pd.DataFrame({"b": bins, "x": x, "y": y}).groupby("b").agg(kx=("x", "median"), ky=("y", "mean"))
    assert np.allclose(knots.kx.values, ref.kx.values) and np.allclose(knots.ky.values, ref.ky.values)
    pts = spark.createDataFrame([("a", 0.5), ("a", 1.5), ("a", 30.0), ("a", 31.0), ("a", None), ("b", 3.0)],
                                "g string, q double")
    got = interpolate(pts, spark.createDataFrame(knots), ["g"], "q", "e").toPandas()
    exp = np_interp(ref.kx.values.astype(float), ref.ky.values, np.array([0.5, 1.5, 30.0, 31.0]))
    for qv, ev in zip([0.5, 1.5, 30.0, 31.0], exp):
        val = got[got.q == qv].e.iloc[0]
        assert (pd.isna(val) and np.isnan(ev)) or abs(val - ev) < 1e-12
    assert got[got.q.isna()].e.isna().all() and got[got.g == "b"].e.isna().all()


def test_knots_lie_at_the_medians_of_bins_of_any_size(spark):
    sizes = [1, 2, 3, 11, 12, 13, 14, 25, 40, 100]
    rows = [(n, round(1.7 * ((i * 7) % n), 1), float(i)) for n in sizes for i in range(n)]
    found = binned_knots(spark.createDataFrame(rows, "g int, x double, y double"), ["g"], "x", "y").toPandas()
    for n in sizes:
        x = sorted(r[1] for r in rows if r[0] == n)
        q = min(12, n)
        bins = [max(1, -(-i * q // (n - 1))) if n > 1 else 1 for i in range(n)]
        medians = pd.Series(x).groupby(bins).median()
        assert np.allclose(np.sort(found[found.g == n].kx), sorted(set(medians)), atol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leak_safe_lowess_history_matches_direct_fits(spark, data_root, folder):
    from draftlens import jobs
    from draftlens.plans import expected
    link = jobs.linked(spark, os.path.join(data_root, folder)).cache()
    got = expected.expected_lowess_history(link).toPandas()
    rows = expected.with_ppg(link).toPandas()
    exp = []
    for (g, yr), grp in rows[rows.pos_group.notna()].groupby(["pos_group", "year"]):
        tr = rows[(rows.pos_group == g) & (rows.year < yr) & rows.avg_num.notna() & rows.ppr_pg.notna()]
        vals = np.full(len(grp), np.nan)
        if len(tr) >= 25:
            xs, fit = np_lowess(tr.avg_num.values, tr.ppr_pg.values)
            vals = np_interp(xs, fit, grp.avg_num.values.astype(float))
        exp.append(pd.DataFrame({"year": yr, "player_clean": grp.player_clean.values, "ref": vals}))
    m = got.merge(pd.concat(exp), on=["year", "player_clean"], how="left")
    a = m.expected_ppr_pg_curr_hist.astype(float).values
    b = m.ref.astype(float).values
    assert (np.isnan(a) == np.isnan(b)).all()
    ok = ~np.isnan(a)
    assert np.max(np.abs(a[ok] - b[ok])) < 1e-8


def test_history_is_leak_safe(spark, data_root):
    """Changing rows of later years leaves a year's leak-safe expectation unchanged."""
    from draftlens import jobs
    from draftlens.plans import expected
    from pyspark.sql import functions as F
    link = jobs.linked(spark, os.path.join(data_root, "sf0.01")).cache()
    base = expected.expected_binned_history(link).where("year <= 2019")
    altered_link = link.withColumn("fantasy_ppr", F.when(F.col("year") >= 2020, F.col("fantasy_ppr") * 3)
                                   .otherwise(F.col("fantasy_ppr")))
    altered = expected.expected_binned_history(altered_link).where("year <= 2019")
    diff = base.exceptAll(altered).count() + altered.exceptAll(base).count()
    assert diff == 0


def test_rounds_of_a_fit_keep_a_row_for_each_block(spark):
    pairs = spark.range(200).select(F.lit("a").alias("key"), (F.col("id") * 1.0).alias("_x"), (F.col("id") % 7 * 1.0).alias("_y"))
    points = lowess._with_runs(pairs, ["key"], 0.3, 50, [])
    fitted = lowess._fit(lowess._in_blocks(points, ["key"]), lowess._blocks_to_read(points, ["key"]), ["key"]).collect()
    assert sorted((r["_block"], len(r["_fit"])) for r in fitted) == [(0, 50), (1, 50), (2, 50), (3, 50)]


def test_rankings_and_link_are_not_worked_out_again_for_each_reader(spark, data_root):
    read = jobs.linked(spark, f"{data_root}/sf0.001").inputFiles()
    assert read and all("/link-" in path for path in read)


def test_runs_of_neighbours_are_found_for_whole_blocks(spark):
    x = sorted([*[5.0] * 30, *[float(i * i % 97) for i in range(170)]])  # tied points fill more than one block
    pairs = spark.createDataFrame([("a", v, float(i * 7 % 11)) for i, v in enumerate(x)], "key string, _x double, _y double")
    blocks = sorted(lowess._with_runs(pairs, ["key"], 0.3, 20, []).collect(), key=lambda r: r["_block"])
    assert [len(r["_x"]) for r in blocks] == [20] * 10
    k, least = 60, pairs.toPandas().groupby("_x")["_y"].min()
    left = [next(i for i in range(200 - k + 1) if i == 200 - k or x[i] + x[i + k] >= 2 * v) for v in x]
    assert [i for r in blocks for i in r["_left"]] == left
    assert [v for r in blocks for v in r["_reach"]] == [max(v - x[i], x[i + k - 1] - v) for v, i in zip(x, left)]
    assert [v for r in blocks for v in r["_tie_y"]] == [least[v] for v in x]


def test_only_curves_that_are_asked_for_are_fitted(spark):
    from draftlens.plans import expected
    rows = [("QB", year, float(i), 10.0 + i % 5 if year < 2022 else None) for year in (2020, 2021, 2022) for i in range(30)]
    board = spark.createDataFrame(rows, "pos_group string, year int, avg_num double, ppr_pg double")
    pairs = expected.history_training_pairs(board, board.where(expected.has_gap()))
    assert [tuple(r) for r in pairs.groupBy("year").count().collect()] == [(2021, 30)]

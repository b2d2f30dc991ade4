"""Approximate aggregates against exact counts and ranks."""

from __future__ import annotations

import os

import numpy as np

from draftlens import jobs


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    """``got`` is a value of the group whose rank (ties: any of their ranks) is within
    0.01 n of q n -- or within one rank, since ranks are integers and q n need not be."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    slack = max(0.01 * n, 1.0)
    return got in v and (lo - slack - 1e-9 <= q * n <= hi + slack + 1e-9)


def test_distinct_players_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = jobs.distinct_players_approx(spark, d).toPandas()
    rows = jobs.Tables(spark, d).weekly_stats.toPandas()
    exact = rows.groupby(["season", "recent_team"]).player_id.nunique()
    for r in got.itertuples():
        e = exact[(r.season, r.recent_team)]
        assert r.approx_players == e if e < 20 else abs(r.approx_players - e) <= 0.05 * e


def test_quantiles_are_values_near_the_exact_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = jobs.ppg_quantiles_approx(spark, d).toPandas()
    state = jobs.weekly_current(spark, d).where("season_type = 'REG' and fantasy_points_ppr is not null").toPandas()
    for r in got.itertuples():
        vals = state[(state.season == r.season) & (state.position == r.position)].fantasy_points_ppr.values
        assert len(vals) == r.n
        for q, g in ((0.2, r.q20), (0.5, r.q50), (0.8, r.q80)):
            assert _rank_ok(vals, g, q)


def test_snap_share_quantiles_near_exact_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = jobs.snap_share_quantiles_approx(spark, d).toPandas()
    share = jobs.snap_share_season(spark, d).where("offense_snap_percentage is not null").toPandas()
    for r in got.itertuples():
        vals = share[(share.season == r.season) & (share.position == r.position)].offense_snap_percentage.values
        assert len(vals) == r.n
        assert _rank_ok(vals, r.q50, 0.5) and _rank_ok(vals, r.q90, 0.9)

"""Labels, serving questions, expected points and model tables on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from draftlens.plans import expected, labels, model_tables, serving
from draftlens.plans.roster import TRACKING_METRICS
from draftlens.plans.weekly import SEASON_MEASURES
from draftlens.session import scratch_path

GAP = "per_game_perf_rel_expectations"


@pytest.fixture(scope="module")
def past(spark):
    # Made-up players for the tests.
    rows = [("Ann Lee", "WR", 2020, 5.0, 10.0, 15.0), ("Bo Ray", "WR", 2020, -2.0, 20.0, 8.0), ("Cy Dee", "WR", 2020, 4.9, 30.0, 9.0),
            ("Di Fox", "WR", 2020, -1.9, 40.0, 7.0), ("Ed Roe", "WR", 2020, 0.0, 50.0, 6.0), ("Flo Ng", "QB", 2024, 1.0, 60.0, 5.0),
            ("Ann Lee", "WR", 2021, 1.0, 12.0, 14.0)]
    return spark.createDataFrame(rows, f"player_fixed string, pos_group string, merge_year int, {GAP} double, avg_adp double, ppg_fantasy_ppr double")


@pytest.fixture(scope="module")
def predicted(spark):
    return spark.createDataFrame([("Ann Lee", "AAA", "WR", 2025, 11.0, 60.0, 10.0, 30.0), ("Gus Poe", "BBB", "TE", 2025, None, 20.0, 50.0, 30.0)],
                                 "player_fixed string, team_name string, position string, merge_year int, avg_adp double, "
                                 "average_probability_over double, average_probability_under double, average_probability_neutral double")


def test_asymmetric_labels_of_receivers(past):
    got = {(r.player_fixed, r.merge_year): (r.label, r.split) for r in labels.label_asymmetric(past).collect()}
    assert got == {("Ann Lee", 2020): ("over", "train"), ("Bo Ray", 2020): ("under", "train"), ("Cy Dee", 2020): ("neutral", "train"),
                   ("Di Fox", 2020): ("neutral", "train"), ("Ed Roe", 2020): ("neutral", "train"), ("Ann Lee", 2021): ("neutral", "val")}


def test_year_percentile_labels_need_five_rows(past):
    got = {(r.player_fixed, r.merge_year): (r.label, r.lo, r.hi) for r in labels.label_year_percentile(past).collect()}
    low, high = pytest.approx(-1.92), pytest.approx(4.92)  # a fifth of the way from one end of the five sorted gaps to the other
    assert got[("Ann Lee", 2020)] == ("over", low, high) and got[("Bo Ray", 2020)] == ("under", low, high)
    assert got[("Cy Dee", 2020)][0] == got[("Di Fox", 2020)][0] == "neutral"
    assert got[("Flo Ng", 2024)] == ("neutral", None, None)


def test_split_counts_and_shares(past):
    got = {(r.pos_group, r.split, r.label): (r.n, r.share) for r in labels.time_split_counts(labels.label_threshold(past)).collect()}
    assert got == {("WR", "train", "over"): (2, 0.4), ("WR", "train", "under"): (1, 0.2), ("WR", "train", "neutral"): (2, 0.4),
                   ("WR", "val", "neutral"): (1, 1.0), ("QB", "test", "neutral"): (1, 1.0)}


def test_served_views_and_questions(spark, past, predicted):
    served = serving.load_serving_tables(spark, predicted, past, scratch_path(spark, "served"))
    serving.require_views(spark)
    assert sorted((r.player, r.year, r.adp, r.source) for r in served.where("player in ('Ann Lee', 'Gus Poe')").collect()) == [
        ("Ann Lee", 2020, 10.0, "history"), ("Ann Lee", 2021, 12.0, "history"), ("Ann Lee", 2025, 11.0, "predictions")]
    with pytest.raises(RuntimeError, match="v_absent"):
        serving.require_views(spark, ["v_adp", "v_absent"])
    history = spark.table("v_history")
    assert [(r["rank"], r.player) for r in serving.top_under(history, 2020, 2).orderBy("rank").collect()] == [(1, "Bo Ray"), (2, "Di Fox")]
    span = serving.adp_history(served, "Ann Lee", 2021, 2025)
    assert [(r.year, r.adp) for r in span.collect()] == [(2021, 12.0), (2025, 11.0)]
    series = serving.adp_series_feed(serving.adp_history(served, "e", 2020, 2020))  # three names hold an e
    assert [(r.year, r.adp, r.n) for r in series.collect()] == [(2020, 30.0, 3)]
    points = serving.chart_scatter_feed(history, 2024)
    assert [(r.player, r.x, r.y) for r in points.collect()] == [("Flo Ng", 60.0, 1.0)]


def test_expected_points_take_the_previous_slice_and_scale_by_season(spark):
    # Made-up link rows: 30 players a year whose points fall in a straight line with the pick, which the curves must return.
    rows = [(year, f"p{k}", f"P{k}", "RB", float(k), 10, 10.0 * (40 - k + shift)) for year, shift in ((2020, 0), (2021, 5)) for k in range(1, 31)]
    link = spark.createDataFrame(rows, "year int, player_clean string, player_fixed string, pos_group string, avg_num double, games_g int, fantasy_ppr double")
    got = {(r.year, r.player_clean): r for r in expected.expected_points(link).collect()}
    first, second = got[(2020, "p10")], got[(2021, "p10")]
    assert first.expected_ppr_pg_curr_hist is None and first.expected_ppr_pg_prev is None
    assert second.expected_ppr_pg_curr_hist == pytest.approx(30.0) and second.expected_ppr_pg_prev == pytest.approx(30.0)
    assert second.expected_ppr_season_prev == pytest.approx(30.0 * 17)
    assert (first.actual_ppr_season_std, second.actual_ppr_season_std) == (30.0 * 16, 35.0 * 17)


def test_veteran_table_leaves_rookie_seasons_out(spark):
    # Made-up players for the test.
    labelled = spark.createDataFrame([(2021, "Ann Lee", "WR", "over"), (2021, "Bo Ray", "WR", "under")],
                                     "merge_year int, player_fixed string, pos_group string, label string")
    season = spark.createDataFrame([("a", "Ann Lee", 2020, 0), ("a", "Ann Lee", 2019, 1), ("b", "Bo Ray", 2020, 1)],
                                   "player_id string, display_name string, season int, rookie int").select(
        "*", *[F.lit(3.0).alias(m) for m in SEASON_MEASURES])
    metrics = [m for names in TRACKING_METRICS.values() for m in names]
    tracking = spark.createDataFrame([], "season int, week int, season_type string, stat_kind string, player_gsis_id string, player_display_name string, "
                                         "player_position string, team_abbr string, " + ", ".join(f"{m} double" for m in dict.fromkeys(metrics)))
    snaps = spark.createDataFrame([("Ann Lee", 2020, "WR", 500.0, 0.8)],
                                  "player string, season int, position string, offense_snaps double, offense_snap_percentage double")
    rows = model_tables.veteran_model_table(labelled, season, tracking, snaps).collect()
    assert [(r.player_fixed, r.stats_season, r.games, r.prev_snap_share) for r in rows] == [("Ann Lee", 2020, 3.0, 0.8)]


@pytest.fixture
def fitted(spark, monkeypatch):
    """Link four boards of 30 quarterbacks and 30 receivers, the last without results, and note the curves fitted in a test.

    The mean at each draft place stands in for the smoothed curve, which takes longer.
    """
    from draftlens import jobs
    rows = [(year, f"{pos.lower()} a{i}", f"{pos} A{i}", pos, float(i), 16, 300.0 - 4 * i + (7 * i + year) % 11 if year < 2021 else None)
            for year in range(2018, 2022) for pos in ("QB", "WR") for i in range(30)]
    link = spark.createDataFrame(rows, "year int, player_clean string, player_fixed string, pos_group string, avg_num double, games_g int, fantasy_ppr double")
    found = []

    def means(pairs, keys, x, y, **_):
        found.append({tuple(r) for r in pairs.select(*keys).distinct().collect()})
        return pairs.groupBy(*keys, F.col(x).alias("kx")).agg(F.avg(y).alias("ky"))

    monkeypatch.setattr(expected, "lowess_knots", means)
    monkeypatch.setattr(jobs, "linked", lambda *_: link)
    monkeypatch.setattr(jobs, "predictions", lambda *_: spark.createDataFrame(
        [("QB A1", "ABC", "QB", 2025.0, 9.5, 0.1, 0.2, 0.7)], ["player_fixed", "team_name", "position", "merge_year", "avg_adp", *serving.PROB_COLS]))
    return found


def test_labels_of_receivers_need_no_other_curves(spark, fitted):
    from draftlens import jobs
    found = jobs.label_asymmetric(spark, "").collect()
    assert fitted == [{("WR", 2019), ("WR", 2020)}]
    assert sorted(found) == sorted(labels.label_asymmetric(jobs.history(spark, "")).collect()) and len(found) == 60


def test_a_players_year_needs_only_that_years_curves(spark, fitted):
    from draftlens import jobs
    found = jobs.player_lookup(spark, "", "WR A2", 2020).collect()
    assert fitted == [{("QB", 2020), ("WR", 2020)}]
    assert found == serving.player_lookup(*jobs.views(spark, ""), "WR A2", 2020).collect() and found[0].player == "WR A2"


def test_a_players_series_needs_only_the_curves_of_its_rows(spark, fitted):
    from draftlens import jobs
    found = jobs.adp_series_feed(spark, "", "QB A1").collect()
    assert fitted == [{("QB", 2019), ("QB", 2020)}]
    assert [tuple(r) for r in found] == [(2019, 1.0, 1), (2020, 1.0, 1), (2025, 9.5, 1)]


def test_boards_without_results_stay_but_need_no_curve(spark, fitted):
    from draftlens import jobs
    found = expected.lowess_where_played(expected.draft_points(jobs.linked(spark, ""))).collect()
    assert fitted == [{(pos, year) for pos in ("QB", "WR") for year in (2019, 2020)}]
    assert len(found) == 240
    assert {r.year for r in found if r.expected_ppr_pg_curr_hist is not None} == {2019, 2020}


def test_draft_points_hold_only_what_curves_and_their_tables_read(spark):
    link = spark.createDataFrame([(2020, "ann lee", "Ann Lee", "WR", 3.5, 7, 10, 150.0)],
                                 "year int, player_clean string, player_fixed string, pos_group string, avg_num double, adp_rank long, games_g int, fantasy_ppr double")
    assert expected.draft_points(link).first().asDict() == {
        "year": 2020, "player_clean": "ann lee", "player_fixed": "Ann Lee", "pos_group": "WR", "avg_num": 3.5, "ppr_pg": 15.0}

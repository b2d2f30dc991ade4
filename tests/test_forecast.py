"""Forecasts from counts by year, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from draftlens.plans import forecast as fc
from draftlens.plans.model_tables import rookie_board_rows
from draftlens.sources.tables import SCHEMAS

CHANCES = ["prob_over", "prob_neutral", "prob_under"]


def _rows(seed=1):
    draw = np.random.default_rng(seed)
    n = 400
    games = draw.integers(1, 18, n).astype(float)
    return pd.DataFrame({"merge_year": draw.integers(2016, 2022, n), "player_fixed": [f"p{k}" for k in range(n)], "pos_group": np.where(np.arange(n) % 4, "RB", "WR"),
                         "label": np.where(games > 12, "over", np.where(games < 6, "under", "neutral")),
                         "games": np.where(np.arange(n) % 17, games, np.nan), "carries": draw.normal(size=n)})


def _score(spark, rows, last=None, features=("games", "carries")):
    table = spark.createDataFrame(rows)
    fitted = fc.fit_forecast(table, {"RB": list(features), "WR": list(features)}, last)
    return fc.score_forecast(table, fitted).toPandas().set_index("player_fixed").sort_index()


def test_learns_from_earlier_years(spark):
    rows = _rows()
    found = _score(spark, rows)
    assert len(found) == 400
    assert np.allclose(found[CHANCES].sum(axis=1), 1, atol=1e-9) and found[CHANCES].min().min() >= 0
    for (year, group), part in found.groupby(["merge_year", "pos_group"]):
        assert (part.n_train == ((rows.merge_year < year) & (rows.pos_group == group)).sum()).all()
    assert np.allclose(found[found.n_train == 0][CHANCES], 1 / 3)
    assert (found.predicted == found.label)[found.merge_year >= 2019].mean() > 0.7
    report = fc.yearly_report(spark.createDataFrame(found.reset_index())).toPandas()
    assert len(report) == 6 * 2 * 6


@pytest.mark.parametrize("last", [None, 2018])
def test_later_labels_change_nothing(spark, last):
    rows = _rows()
    found = _score(spark, rows, last)
    later = rows.merge_year >= (2019 if last else 2020)
    changed = rows.assign(label=np.where(later, np.roll(rows.label, 7), rows.label))
    changed.loc[later & (np.arange(400) % 5 == 0), "label"] = None
    same = _score(spark, changed, last)
    years = found.merge_year > 0 if last else found.merge_year <= 2020
    assert np.array_equal(found.loc[years, CHANCES], same.loc[years, CHANCES])
    assert last or not np.array_equal(found.loc[~years, CHANCES], same.loc[~years, CHANCES])


def test_leaf_counts_match_single_rows(spark):
    rows = _rows(2)
    table = spark.createDataFrame(rows)
    one = fc.fit_forecast(table, {"RB": ["games"], "WR": []})
    two = fc.fit_forecast(table.repartition(7), {"RB": ["games"], "WR": []})
    assert one.counts.keys() == two.counts.keys()
    for key, counts in one.counts.items():
        assert np.array_equal(counts, two.counts[key])
        per_tree = counts.reshape(fc.TREES, -1, 3).sum(axis=1)
        here = rows[(rows.pos_group == key[0]) & (rows.merge_year == key[1])].label.value_counts()
        assert (per_tree == [here.get(c, 0) for c in ("over", "neutral", "under")]).all()


def test_saved_models_name_their_features(spark, tmp_out):
    table = spark.createDataFrame(_rows())
    fc.save_forecast(fc.fit_forecast(table, {"RB": ["games"]}, 2018), f"{tmp_out}/models", spark)
    saved = spark.read.parquet(f"{tmp_out}/models/pos_group=RB").first()
    assert (saved.features, saved.classes, saved.last_training_year) == (["games"], ["over", "neutral", "under"], 2018)


def test_rookie_rows(spark):
    expected = spark.createDataFrame(
        [(2020, "Ann Lee", "WR", 10.0, 12.0, 8.0), (2021, "Ann Lee", "WR", 9.0, 12.0, 8.0), (2025, "Bo", "QB", 3.0, None, None), (2020, "Cy", "K", 1.0, 1.0, 1.0)],
        "year int, player_fixed string, pos_group string, avg_num double, ppr_pg double, expected_ppr_pg_curr_hist double")
    roster = [("1", "Ann Lee", "WR", 2020), ("2", "Ann Lee", "WR", 2020), ("3", "Ann Lee", "TE", 2020), ("4", "Bo", "QB", 2025), ("5", "Cy", "K", 2020)]
    players = spark.createDataFrame([(i, n, None, None, g, g, y, y, None, None, 7, None) for i, n, g, y in roster], SCHEMAS["players"])
    college = spark.createDataFrame([(9, "ann lee", "WR", 2019)], "player_id long, player string, position string, season int")
    from draftlens.plans.model_tables import COLLEGE_STATS
    college = college.selectExpr("*", *[f"1.0D as {c}" for c in COLLEGE_STATS])
    found = rookie_board_rows(expected, players, college).collect()
    assert sorted((r.merge_year, r.gsis_id, r.label or "", r.passing_YDS_cyr1 or 0, r.draft_number) for r in found) == [
        (2020, "1", "over", 1.0, 7), (2020, "2", "over", 1.0, 7), (2025, "4", "", 0, 7)]


def test_rookie_table_keeps_wanted_positions(spark):
    from draftlens.plans.model_tables import COLLEGE_STATS, rookie_model_table
    lines = spark.createDataFrame([("1", "wr/te", 1), ("2", "K", 1), ("3", "QB", 0), ("4", None, 1), ("5", "qb", 1)], "player_id string, Position string, rookie int")
    players = spark.createDataFrame([("1", "Ann Lee", None, None, None, None, 2020, None, None, None, None, None)], SCHEMAS["players"])
    seasons = spark.createDataFrame([(9, "ann lee", "WR", year) for year in range(2013, 2021)], "player_id long, player string, position string, season int")
    found = {r.player_id: r for r in rookie_model_table(lines, players, seasons.selectExpr("*", *[f"double(season) as {c}" for c in COLLEGE_STATS])).collect()}
    assert found.keys() == {"1", "5"}
    assert [found["1"][f"passing_YDS_cyr{k}"] for k in (1, 2, 3, 4)] == [2019.0, 2018.0, 2017.0, 2016.0] and found["5"].passing_YDS_cyr1 is None

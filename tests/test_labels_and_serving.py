"""Laws of the labelling jobs and the answers of the serving questions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from draftlens import jobs
from draftlens.plans import labels, serving


@pytest.fixture(scope="module")
def hist(spark, data_root):
    return jobs.history(spark, os.path.join(data_root, "sf0.01")).cache()


def test_threshold_labels(hist):
    df = labels.label_threshold(hist).toPandas()
    th = df.pos_group.map(lambda g: 3.0 if g == "QB" else 2.0)
    assert ((df.d >= th) == (df.label == "over")).all()
    assert ((df.d <= -th) == (df.label == "under")).all()
    assert set(df.split.dropna()) <= {"train", "val", "test"}


def test_train_percentiles_ignore_later_years(hist):
    base = labels.label_train_percentile(hist).select("pos_group", "lo", "hi").distinct()
    moved = hist.withColumn("per_game_perf_rel_expectations",
                            F.when(F.col("merge_year") > 2020, F.lit(99.0))
                            .otherwise(F.col("per_game_perf_rel_expectations")))
    again = labels.label_train_percentile(moved).select("pos_group", "lo", "hi").distinct()
    assert base.exceptAll(again).count() == 0


def test_class_weight_law(hist):
    w = labels.class_weights(labels.label_threshold(hist)).toPandas()
    for g, grp in w.groupby("pos_group"):
        if (grp.n_c > 0).all():
            assert abs((grp.n_c * grp.weight).sum() - grp.n.iloc[0]) < 1e-9


def test_agreement_matrix_counts_sum_to_rows(hist):
    m = labels.label_agreement_matrix(hist).toPandas()
    per = hist.groupBy("pos_group").count().toPandas().set_index("pos_group")["count"]
    tot = m.groupby("pos_group")[["pred_over", "pred_neutral", "pred_under"]].sum().sum(axis=1)
    assert (tot == per.loc[tot.index]).all()
    assert (m.groupby("pos_group").size() == 3).all()


def test_report_zero_division_and_rows(hist):
    rep = labels.label_agreement_report(hist).toPandas()
    assert set(rep["class"]) == {"over", "neutral", "under", "accuracy", "macro avg", "weighted avg"}
    assert rep[rep["class"] == "accuracy"].precision.isna().all()


def test_top_over_and_year_routing(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    vp, vh = jobs.views(spark, d)
    top = serving.top_over(vh, 2020, 5).toPandas()
    assert list(top["rank"]) == list(range(1, len(top) + 1))
    assert top.ppg_diff.is_monotonic_decreasing
    routed = serving.top_performers(vp, vh, 2025, 5)
    assert "team" in routed.columns


def test_lookup_exact_else_contains(spark):
    # Made-up players for the test.
    vh = spark.createDataFrame(
        [("Ann Lee", "WR", 2020, 10.0, 1.0, 12.0), ("Ann Leeds", "WR", 2020, 20.0, -1.0, 8.0),
         ("Bo Ray", "RB", 2020, 30.0, 0.5, 9.0)],
        "player string, position string, year int, avg_adp double, ppg_diff double, ppg_fantasy_ppr double")
    vp = spark.createDataFrame([], "player string, team string, position string, year int, avg_adp double, "
                                   "average_probability_over double, average_probability_under double, "
                                   "average_probability_neutral double")
    exact = serving.player_lookup(vp, vh, "Ann Lee", 2020).toPandas()
    assert list(exact.player) == ["Ann Lee"]
    partial = serving.player_lookup(vp, vh, "Ann", 2020).toPandas()
    assert sorted(partial.player) == ["Ann Lee", "Ann Leeds"]


def test_answer_payload_keeps_nulls(spark):
    ans = spark.createDataFrame([(1, "A", None, 2.5)], "rank int, player string, position string, ppg_diff double")
    out = serving.answer_payload(ans, [F.col("rank")]).toPandas()
    assert out.payload[0] == '{"player":"A","position":null,"ppg_diff":2.5}'

"""The player-week store: batches in any order, replays and restarts give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from draftlens import jobs
from draftlens.plans.weekly import current_state, season_rollup
from draftlens.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_validation_passes_clean_rows_on(spark, data_root):
    from draftlens.plans.weekly import validate_rows
    rows = read_table(spark, os.path.join(data_root, "odd"), "weekly_stats")
    clean, bad = validate_rows(rows)
    assert clean.count() + bad.count() == rows.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_unpivot_round_trip(spark, data_root):
    from draftlens.plans.weekly import SEASON_MEASURES, repivot_season, unpivot_season
    lines = jobs.season_lines(spark, os.path.join(data_root, "odd"))
    long = unpivot_season(lines)
    assert long.count() == 16 * lines.count()
    back = repivot_season(long)
    wide = lines.select("player_id", "season", *[F.col(c).cast("double") for c in SEASON_MEASURES])
    assert _same(back.select(*wide.columns), wide)


def test_latest_version_wins_in_the_hour_that_clocks_skip(spark):
    # Made-up versions of one player-week, delivered around the start of daylight saving time in New York.
    from draftlens.plans import weekly
    from draftlens.sources.tables import SCHEMAS
    nulls = ", ".join(f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in SCHEMAS["weekly_stats"].fields
                      if f.name not in ("loaded_at", "fantasy_points"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql(f"""select {nulls}, cast(points as double) fantasy_points, cast(at as timestamp_ntz) loaded_at
                             from values (9, '2024-03-10 02:30:00'), (1, '2024-03-10 03:15:00') t(points, at)""")
        assert [(r.fantasy_points, r.n_versions) for r in weekly.current_state(rows).collect()] == [(1.0, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_nan_counts_as_the_largest_number(spark):
    # Made-up versions of one player-week that were delivered at the same time.
    from draftlens.sources.tables import SCHEMAS
    nulls = ", ".join(f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in SCHEMAS["weekly_stats"].fields if f.name != "fantasy_points_ppr")
    for points, want in (([5.0, float("nan"), 9.0, None], "nan"), ([5.0, None, 9.0], "9.0")):
        rows = spark.createDataFrame([(p,) for p in points], "fantasy_points_ppr double").selectExpr(*nulls.split(", "), "fantasy_points_ppr")
        assert [str(r.fantasy_points_ppr) for r in current_state(rows).collect()] == [want]


def _versions(spark):
    """Made-up deliveries: repeats, a restated week, negative zeros, and keys, weeks and names that are null."""
    from draftlens.sources.tables import SCHEMAS
    given = ["player_id", "player_display_name", "position", "season", "week", "season_type", "fantasy_points_ppr", "loaded_at"]
    rows = spark.createDataFrame([
        ("a", "Ann", "WR", 2020, 1, "REG", 5.0, "2020-09-14"), ("a", "Ann", "WR", 2020, 1, "REG", 5.0, "2020-09-14"),
        ("a", "Ann", "WR", 2020, 1, "REG", 7.0, "2020-09-20"), ("a", None, "TE", 2020, 2, "REG", -0.0, None),
        ("a", None, "TE", 2020, 2, "REG", 0.0, None), (None, "Bo", "QB", 2020, 1, "REG", None, "2020-09-14"),
        (None, "Cy", "RB", 2020, None, "REG", 3.0, "2020-09-14"), ("d", "Di", "QB", None, None, "REG", -0.0, "2020-09-14")],
        ", ".join(f"{c} {'string' if c == 'loaded_at' else SCHEMAS['weekly_stats'][c].dataType.simpleString()}" for c in given))
    return rows.select(*[(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["weekly_stats"].fields])


def test_state_without_versions_takes_one_shuffle(spark):
    state = current_state(_versions(spark))
    plan = state.drop("n_versions")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    values = [(r.player_id, r.season, r.week, str(r.fantasy_points_ppr)) for r in state.drop("n_versions").collect()]
    assert sorted(values, key=str) == sorted([("a", 2020, 1, "7.0"), ("a", 2020, 2, "0.0"), (None, 2020, 1, "None"), (None, 2020, None, "3.0"), ("d", None, None, "0.0")], key=str)
    assert sorted(r.n_versions for r in state.collect()) == [1, 1, 1, 1, 2]


def test_season_lines_name_the_latest_week(spark):
    lines = season_rollup(current_state(_versions(spark)))
    assert sorted(((r.player_id, r.season, r.display_name, r.position, r.games) for r in lines.collect()), key=str) == sorted(
        [("a", 2020, None, "TE", 2), (None, 2020, "Bo", "QB", 2), ("d", None, None, None, 1)], key=str)
    plan = lines.select("player_id", "position", "games")._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by(position" in plan and "partial_max_by(player_display_name" not in plan and "partial_max_by(struct" not in plan

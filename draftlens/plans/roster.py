"""Roster ingest, tracking metrics, position master tables and the name/id crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions import clean_name
from draftlens.sources.tables import SCHEMAS

FANTASY_GROUPS = ["QB", "RB", "WR", "TE"]
TRACKING_METRICS = {
    "passing": ["avg_time_to_throw", "aggressiveness", "completion_percentage_above_expectation"],
    "rushing": ["efficiency", "rush_yards_over_expected_per_att"],
    "receiving": ["avg_separation", "avg_cushion", "catch_percentage"],
}
TRACKING_COLUMNS = ["season", "stat_kind", "player_display_name", "player_gsis_id",
                    "player_position", "team_abbr"] + [m for ms in TRACKING_METRICS.values() for m in ms]


def roster_ingest(players: DataFrame, first_season: int = 2014, last_season: int = 2025) -> DataFrame:
    """Fantasy-position players active in the studied seasons, all roster columns."""
    cols = [f.name for f in SCHEMAS["players"].fields]
    return (players.where(F.col("last_season").between(first_season, last_season)
                          & F.col("position_group").isin(*FANTASY_GROUPS))
            .select(*cols))


def tracking_season_totals(tracking: DataFrame) -> DataFrame:
    """Regular-season total rows (week 0) of every stat kind, columns unchanged."""
    return (tracking.where((F.col("season_type") == "REG") & (F.col("week") == 0))
            .select(*TRACKING_COLUMNS))


def tracking_by_kind(tracking: DataFrame) -> dict[str, DataFrame]:
    """One table per stat kind, each with only that kind's metrics."""
    totals = tracking_season_totals(tracking)
    return {kind: totals.where(F.col("stat_kind") == kind)
            .select("season", "player_display_name", "player_gsis_id", "player_position",
                    "team_abbr", *metrics)
            for kind, metrics in TRACKING_METRICS.items()}


def _master(merged: DataFrame, tracking: DataFrame, kind: str, left_cols: list[str]) -> DataFrame:
    right = (tracking_season_totals(tracking).where(F.col("stat_kind") == kind)
             .select(F.col("player_display_name").alias("_name"), F.col("season").alias("_season"),
                     *TRACKING_METRICS[kind]))
    joined = merged.join(right, (F.col("display_name") == F.col("_name"))
                         & (F.col("season") == F.col("_season")), "left")
    return joined.select(*left_cols, *TRACKING_METRICS[kind])


def passing_master(merged: DataFrame, tracking: DataFrame) -> DataFrame:
    """Passer season lines (QB group) with season-total passing tracking metrics."""
    qbs = merged.where(F.col("position_group") == "QB")
    return _master(qbs, tracking, "passing",
                   ["player_id", "season", "display_name", "rookie", "games", "passing_yards",
                    "fantasy_points_ppr"])


def rushing_master(merged: DataFrame, tracking: DataFrame) -> DataFrame:
    """All season lines with season-total rushing tracking metrics."""
    return _master(merged, tracking, "rushing",
                   ["player_id", "season", "display_name", "position_group", "rookie", "games",
                    "rushing_yards", "fantasy_points_ppr"])


def receiving_master(merged: DataFrame, tracking: DataFrame) -> DataFrame:
    """All season lines with season-total receiving tracking metrics."""
    return _master(merged, tracking, "receiving",
                   ["player_id", "season", "display_name", "position_group", "rookie", "games",
                    "receiving_yards", "fantasy_points_ppr"])


def name_id_crosswalk(results_clean: DataFrame, players: DataFrame) -> DataFrame:
    """Candidate roster ids for each (year, cleaned sheet name), unmatched names kept."""
    names = results_clean.select("year", "player_clean").distinct()
    roster = players.select(clean_name("display_name").alias("_clean"), "gsis_id",
                            "rookie_season", "last_season")
    cond = ((F.col("player_clean") == F.col("_clean"))
            & (F.col("last_season") >= F.col("year"))
            & (F.col("rookie_season").isNull() | (F.col("rookie_season") <= F.col("year"))))
    cand = names.join(roster, cond, "left")
    counted = cand.groupBy("year", "player_clean").agg(
        F.count("gsis_id").alias("n_candidates"))
    return (cand.select("year", "player_clean", "gsis_id")
            .join(counted, ["year", "player_clean"]))

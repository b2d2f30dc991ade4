"""Declared schemas of the input tables and a reader that applies them.

Every input is read with its declared schema so that a drifting file fails
loudly instead of silently changing types downstream; Parquet column
pruning and predicate pushdown still apply to the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


WEEKLY_COUNT_COLUMNS = ["completions", "attempts", "passing_tds", "interceptions", "carries",
                        "rushing_tds", "receptions", "targets", "receiving_tds", "fumbles_lost"]

SCHEMAS = {
    "players": _schema(
        ("gsis_id", S), ("display_name", S), ("first_name", S), ("last_name", S),
        ("position", S), ("position_group", S), ("rookie_season", I), ("last_season", I),
        ("birth_date", T.DateType()), ("college_name", S), ("draft_number", I), ("status", S)),
    "weekly_stats": _schema(
        ("player_id", S), ("player_display_name", S), ("position", S), ("recent_team", S),
        ("season", I), ("week", I), ("season_type", S),
        ("completions", I), ("attempts", I), ("passing_yards", D), ("passing_tds", I),
        ("interceptions", I), ("carries", I), ("rushing_yards", D), ("rushing_tds", I),
        ("receptions", I), ("targets", I), ("receiving_yards", D), ("receiving_tds", I),
        ("fumbles_lost", I), ("fantasy_points", D), ("fantasy_points_ppr", D),
        ("loaded_at", T.TimestampNTZType())),
    "snap_counts": _schema(
        ("game_id", S), ("season", I), ("game_type", S), ("week", I), ("player", S),
        ("pfr_player_id", S), ("position", S), ("team", S), ("opponent", S),
        ("offense_snaps", D), ("offense_pct", D), ("defense_snaps", D), ("defense_pct", D),
        ("st_snaps", D)),
    "depth_charts": _schema(
        ("season", I), ("week", I), ("season_type", S), ("team", S), ("formation", S),
        ("position", S), ("depth_chart_position", S), ("depth_team_order", I),
        ("player_name", S), ("gsis_id", S), ("status", S)),
    "season_results": _schema(
        ("year", I), ("player", S), ("tm", S), ("fant_pos", S), ("age", I), ("games_g", I),
        ("fantasy_fant_pt", D), ("fantasy_ppr", D), ("fantasy_dk_pt", D), ("fantasy_fd_pt", D),
        ("fantasy_vbd", D), ("fantasy_pos_rank", I), ("fantasy_ov_rank", I)),
    "adp_rankings": _schema(
        ("year", I), ("rank", I), ("player", S), ("team", S), ("bye", S), ("pos", S),
        ("espn", D), ("sleeper", D), ("nfl", D), ("rtsports", D), ("ffc", D), ("fantrax", D),
        ("cbs", D), ("avg", S)),
    "adp_lines": _schema(("file_name", S), ("line_no", I), ("line", S)),
    "college_stats": _schema(
        ("season", I), ("player_id", L), ("player", S), ("team", S), ("conference", S),
        ("position", S), ("category", S), ("stat_type", S), ("stat", S)),
    "tracking_stats": _schema(
        ("season", I), ("season_type", S), ("week", I), ("stat_kind", S),
        ("player_display_name", S), ("player_gsis_id", S), ("player_position", S),
        ("team_abbr", S), ("avg_time_to_throw", D), ("aggressiveness", D),
        ("completion_percentage_above_expectation", D), ("efficiency", D),
        ("rush_yards_over_expected_per_att", D), ("avg_separation", D), ("avg_cushion", D),
        ("catch_percentage", D)),
    "season_sheets": _schema(("file_name", S), ("row_no", I), ("cells", T.ArrayType(S))),
    "college_records": _schema(("file_name", S), ("line_no", I), ("record", S)),
    "plays": _schema(
        ("play_id", L), ("game_id", S), ("season", I), ("week", I), ("season_type", S), ("play_type", S),
        ("posteam", S), ("defteam", S), ("passer_player_id", S), ("rusher_player_id", S),
        ("receiver_player_id", S), ("complete_pass", I), ("air_yards", D), ("yards_gained", D), ("epa", D)),
    "draft_probs": _schema(
        ("player_fixed", S), ("merge_year", D), ("position", S), ("team_name", S), ("avg_adp", D),
        ("xgb_classification_prob_0", D), ("xgb_classification_prob_1", D),
        ("xgb_classification_prob_2", D), ("xgb_percentile_prob_0", D),
        ("xgb_percentile_prob_1", D), ("xgb_percentile_prob_2", D),
        ("rf_classification_prob_neutral", D), ("rf_classification_prob_over", D),
        ("rf_classification_prob_under", D), ("rf_percentile_prob_neutral", D),
        ("rf_percentile_prob_over", D), ("rf_percentile_prob_under", D)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table below a data folder (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).weekly_stats``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

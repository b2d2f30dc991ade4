"""College statistics: ingest, long -> wide, and prior seasons of pro players."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions import norm_name, to_number
from draftlens.functions.names import FANTASY_GROUPS

COLLEGE_COLUMNS = ["season", "player_id", "player", "team", "conference", "position", "category",
                   "stat_type"]

# The wide college table's columns: (category, stat_type) pairs, in output order.
WIDE_STATS = [
    ("passing", "ATT"), ("passing", "COMPLETIONS"), ("passing", "INT"), ("passing", "PCT"),
    ("passing", "TD"), ("passing", "YDS"),
    ("rushing", "CAR"), ("rushing", "LONG"), ("rushing", "TD"), ("rushing", "YDS"),
    ("rushing", "YPC"),
    ("receiving", "LONG"), ("receiving", "REC"), ("receiving", "TD"), ("receiving", "YDS"),
    ("receiving", "YPR"),
    ("fumbles", "FUM"), ("fumbles", "LOST"),
]
WIDE_CATEGORIES = ["passing", "rushing", "receiving", "interceptions", "fumbles"]
WIDE_KEY = ["player_id", "player", "position", "season"]


def college_ingest(college: DataFrame) -> DataFrame:
    """Fantasy-position records with the stat text coerced to a number."""
    return (college.where(F.col("position").isin(*FANTASY_GROUPS))
            .select(*COLLEGE_COLUMNS, to_number("stat").alias("stat_num")))


def college_wide(college: DataFrame) -> DataFrame:
    """One row per (player_id, player, position, season); one summed column per stat."""
    df = college.where(F.col("category").isin(*WIDE_CATEGORIES))
    for c in WIDE_KEY:
        df = df.where(F.col(c).isNotNull())
    df = df.withColumn("_name", F.concat_ws("_", "category", "stat_type"))
    names = [f"{c}_{s}" for c, s in WIDE_STATS]
    value = F.coalesce(to_number("stat"), F.lit(0.0))
    wide = df.groupBy(*WIDE_KEY).pivot("_name", names).agg(F.sum(value))
    return wide.select(*WIDE_KEY, *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


PRIOR_STATS = ["passing_YDS", "rushing_YDS", "receiving_YDS"]


def college_prior_seasons(players: DataFrame, wide: DataFrame, keep: int = 4,
                          stats: list[str] = PRIOR_STATS) -> DataFrame:
    """College seasons before each pro player's rookie year, numbered by recency (1 = latest)."""
    pros = (players.where(F.col("rookie_season").isNotNull())
            .select("gsis_id", "rookie_season", norm_name("display_name").alias("_norm")))
    col = wide.select(norm_name("player").alias("_norm"),
                      F.col("player_id").alias("college_player_id"), "position", "season", *stats)
    joined = pros.join(col, "_norm").where(F.col("season") <= F.col("rookie_season") - 1)
    w = (Window.partitionBy("gsis_id")
         .orderBy(F.col("season").desc(), F.col("college_player_id"), F.col("position")))
    ranked = joined.withColumn("recency", F.row_number().over(w))
    return (ranked.where(F.col("recency") <= keep)
            .select("gsis_id", "rookie_season", "college_player_id", "position", "season",
                    F.col("recency").cast("int"), *stats))

"""Depth charts: weekly normalisation and season role stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions import clean_name, depth_position_group, depth_rank
from draftlens.functions.names import FANTASY_GROUPS

STABILITY_KEY = ["season", "team", "player_id", "player_name", "player_clean", "pos_group"]


def depth_chart_weekly(depth: DataFrame) -> DataFrame:
    """Regular-season offensive listings in QB/RB/WR/TE with a numeric depth rank and flags."""
    reg = F.coalesce(F.lower(F.col("season_type")).contains("reg"), F.lit(False))
    df = depth.where(reg & (F.col("formation") == "Offense"))
    df = df.withColumn("pos_group", depth_position_group("position"))
    df = df.where(F.col("pos_group").isin(*FANTASY_GROUPS))
    rank = depth_rank("depth_team_order", "depth_chart_position")
    df = df.withColumn("depth_rank", rank)
    is_wr = F.col("pos_group") == "WR"
    return df.select(
        "season", "week", "team", F.col("gsis_id").alias("player_id"), "player_name",
        clean_name("player_name").alias("player_clean"), "pos_group",
        F.col("position").alias("position_raw"), F.col("depth_chart_position").alias("slot_raw"),
        "depth_rank",
        F.coalesce((F.col("depth_rank") == 1).cast("int"), F.lit(0)).alias("is_starter"),
        F.coalesce((is_wr & (F.col("depth_rank") <= 2)).cast("int"), F.lit(0)).alias("is_wr_top2"),
        F.coalesce((is_wr & (F.col("depth_rank") <= 3)).cast("int"), F.lit(0)).alias("is_wr_top3"),
        "status")


def depth_chart_stability(weekly: DataFrame) -> DataFrame:
    """Per player-season-club role summary: weeks, starts, rank spread and movements."""
    w = Window.partitionBy(*STABILITY_KEY).orderBy(F.col("week"), F.col("depth_rank").asc_nulls_last())
    diff = F.col("depth_rank") - F.lag("depth_rank").over(w)
    df = weekly.withColumn("_diff", diff)
    order = F.struct(F.col("week"), F.col("depth_rank").isNull(), F.coalesce("depth_rank", F.lit(0)))
    out = df.groupBy(*STABILITY_KEY).agg(
        F.count(F.lit(1)).alias("weeks_listed"),
        F.sum("is_starter").cast("long").alias("weeks_starter"),
        F.avg("depth_rank").alias("avg_depth_rank"),
        F.min("depth_rank").alias("min_depth_rank"),
        F.max("depth_rank").alias("max_depth_rank"),
        F.stddev_pop("depth_rank").alias("rank_std"),
        F.count_if(F.col("_diff") != 0).alias("rank_changes"),
        F.count_if(F.col("_diff") < 0).alias("promotions"),
        F.count_if(F.col("_diff") > 0).alias("demotions"),
        F.min("week").alias("first_week_seen"),
        F.max("week").alias("last_week_seen"),
        F.min_by("depth_rank", order).alias("week1_depth_rank"),
        F.max_by("depth_rank", order).alias("final_week_depth_rank"),
        F.sum("is_wr_top2").cast("long").alias("wr_top2_weeks"),
        F.sum("is_wr_top3").cast("long").alias("wr_top3_weeks"))
    return out.select(
        *STABILITY_KEY, "weeks_listed", "weeks_starter",
        (F.col("weeks_starter") / F.col("weeks_listed")).alias("starter_rate"),
        "avg_depth_rank", "min_depth_rank", "max_depth_rank", "rank_std", "rank_changes",
        "promotions", "demotions", "first_week_seen", "last_week_seen", "week1_depth_rank",
        "final_week_depth_rank", "wr_top2_weeks", "wr_top3_weeks",
        F.coalesce((F.col("week1_depth_rank") == 1).cast("int"), F.lit(0)).alias("starter_week1"))


def write_depth_weekly(weekly: DataFrame, path: str) -> str:
    """Write the weekly table ordered by season, week, team, group and rank.

    A range partitioning on (season, week) followed by a sort inside each
    partition gives files in global order without funnelling into one task.
    """
    order = ["season", "week", "team", "pos_group", "depth_rank"]
    ordered = weekly.repartitionByRange("season", "week").sortWithinPartitions(*order)
    ordered.write.mode("errorifexists").parquet(path)
    return path

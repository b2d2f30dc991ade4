"""Season features from play-by-play data that the weekly stat feed lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions import safe_div

ROLES = {"pass": "passer_player_id", "rush": "rusher_player_id", "target": "receiver_player_id"}
KEY = ["season", "posteam", "player_id"]


def play_value_season(plays: DataFrame) -> DataFrame:
    """Expected points added by role and the shares of targets and air yards, per season, club and player.

    Counts regular-season run and pass plays.  Rows with the same play_id are
    one play.  A null club is a club of its own.  Players of a club in a
    season are few, so shares are taken over the aggregated rows.
    """
    used = plays.where((F.col("season_type") == "REG") & F.col("play_type").isin("run", "pass"))
    once = used.select("play_id", "season", "posteam", *ROLES.values(), "epa", "air_yards").dropDuplicates(["play_id"])
    named = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("player_id")) for role, c in ROLES.items()])
    roles = once.withColumn("_named", F.explode(named)).select("season", "posteam", "_named.*", "epa", "air_yards").where("player_id is not null")
    when = lambda role, c: F.when(F.col("role") == role, F.col(c))
    total = roles.groupBy(*KEY).agg(
        F.count(when("pass", "role")).alias("pass_plays"), F.sum(when("pass", "epa")).alias("passing_epa"),
        F.count(when("rush", "role")).alias("rush_plays"), F.sum(when("rush", "epa")).alias("rushing_epa"),
        F.count(when("target", "role")).alias("targets"), F.sum(when("target", "epa")).alias("receiving_epa"),
        F.sum(when("target", "air_yards")).alias("receiving_air_yards"))
    club = Window.partitionBy("season", "posteam")
    target_share = safe_div("targets", F.sum("targets").over(club))
    air_yards_share = safe_div("receiving_air_yards", F.sum("receiving_air_yards").over(club))
    return total.withColumns({"target_share": target_share, "air_yards_share": air_yards_share}).withColumn(
        "wopr", 1.5 * F.col("target_share") + 0.7 * F.col("air_yards_share"))

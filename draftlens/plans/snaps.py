"""Snap counts: season offensive snaps and share of the club's snaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FANTASY_POSITIONS = ["QB", "RB", "WR", "TE"]


def snap_share_season(snaps: DataFrame) -> DataFrame:
    """Per (team, season, player, position): snaps, club snaps and the share.

    Club snaps are the sum over weeks of the week's largest player count
    (two-level aggregate), computed on (season, team, week) keys and joined
    back by (season, team) -- small keys, no window over a club.
    """
    reg = snaps.where(F.col("position").isin(*FANTASY_POSITIONS) & (F.col("game_type") == "REG"))
    players = (reg.groupBy("team", "season", "player", "position")
               .agg(F.coalesce(F.sum("offense_snaps"), F.lit(0.0)).alias("offense_snaps")))
    weekly_max = reg.groupBy("season", "team", "week").agg(F.max("offense_snaps").alias("_wk"))
    team = weekly_max.groupBy("season", "team").agg(F.sum("_wk").alias("team_snaps"))
    df = players.join(team, ["season", "team"], "left")
    share = F.when(F.col("team_snaps") == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("offense_snaps"), F.col("team_snaps")))
    return df.select("team", "season", "player", "position", "offense_snaps", "team_snaps",
                     share.alias("offense_snap_percentage"))


def snap_share_quantiles_approx(share: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of snap share per (season, position)."""
    df = share.where(F.col("offense_snap_percentage").isNotNull())
    q = F.percentile_approx("offense_snap_percentage", [0.5, 0.9], accuracy)
    out = df.groupBy("season", "position").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("season", "position", "n", F.col("_q")[0].alias("q50"),
                      F.col("_q")[1].alias("q90"))

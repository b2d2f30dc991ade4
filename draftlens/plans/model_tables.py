"""Model tables: veterans (previous-season features) and rookies (prior college seasons).

Veteran rows are the labelled history; each gets the player's season line,
tracking metrics of the position's kind and snap share from the season
before the target year.  Rows whose statistics season was the player's
rookie season are left out (those players go to the rookie table).  Rookie
rows are rookie-season lines with up to four prior college seasons spread
into one column per stat and recency (``<stat>_cyr<k>``, k = 1 latest).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.schema import resolve_column
from draftlens.operators.selection import best_row
from draftlens.plans.college import WIDE_STATS, college_prior_seasons
from draftlens.plans.labels import GAP, with_threshold_label
from draftlens.plans.roster import TRACKING_METRICS, tracking_season_totals
from draftlens.plans.weekly import SEASON_MEASURES

# Tracking kind read for each position group.
TRACKING_KIND = {"QB": "passing", "RB": "rushing", "WR": "receiving", "TE": "receiving"}
ALL_TRACKING = [m for ms in TRACKING_METRICS.values() for m in ms]


def _kind_of(group_col: str):
    expr = F.lit(None).cast("string")
    for g, k in TRACKING_KIND.items():
        expr = F.when(F.col(group_col) == g, F.lit(k)).otherwise(expr)
    return expr


def veteran_model_table(labelled: DataFrame, season_features: DataFrame, tracking: DataFrame,
                        snap_share: DataFrame) -> DataFrame:
    """One row per labelled history row with previous-season features; veterans only."""
    keys = ["merge_year", "player_fixed", "pos_group"]
    rows = labelled.withColumn("_prev", (F.col("merge_year") - 1).cast("int"))
    stats = season_features.select(F.col("display_name").alias("_name"), F.col("season").alias("_sprev"),
                                   "player_id", "rookie", *SEASON_MEASURES)
    df = rows.join(stats, (F.col("player_fixed") == F.col("_name")) & (F.col("_prev") == F.col("_sprev")),
                   "left").drop("_sprev", "_name")
    df = best_row(df, [*keys], [("games", "desc"), ("player_id", "asc")])
    df = df.where(F.coalesce(F.col("rookie"), F.lit(0)) == 0)

    trk = (tracking_season_totals(tracking)
           .select(F.col("player_display_name").alias("_name"), F.col("season").alias("_tseason"),
                   F.col("stat_kind").alias("_kind"), *ALL_TRACKING))
    trk = best_row(trk, ["_name", "_tseason", "_kind"], [(m, "desc") for m in ALL_TRACKING])
    df = df.withColumn("_kind", _kind_of("pos_group"))
    trk = trk.withColumnRenamed("_kind", "_tkind")
    df = df.join(trk, (F.col("player_fixed") == F.col("_name")) & (F.col("_prev") == F.col("_tseason"))
                 & (F.col("_kind") == F.col("_tkind")), "left").drop("_name", "_tseason", "_tkind")

    snaps = (snap_share.groupBy(F.col("player").alias("_sname"), F.col("season").alias("_sseason"),
                                F.col("position").alias("_spos"))
             .agg(F.sum("offense_snaps").alias("prev_offense_snaps"),
                  F.max("offense_snap_percentage").alias("prev_snap_share")))
    df = df.join(snaps, (F.col("player_fixed") == F.col("_sname")) & (F.col("_prev") == F.col("_sseason"))
                 & (F.col("pos_group") == F.col("_spos")), "left").drop("_sname", "_sseason", "_spos")
    return df.drop("_kind", "rookie").withColumnRenamed("_prev", "stats_season")


COLLEGE_STATS = [f"{c}_{s}" for c, s in WIDE_STATS]


def college_columns(players: DataFrame, college_wide: DataFrame, keep: int = 4) -> DataFrame:
    """gsis_id and the player's prior college seasons as ``<stat>_cyr<k>`` columns."""
    stats = COLLEGE_STATS
    prior = college_prior_seasons(players, college_wide, keep, stats)
    wide = (prior.groupBy("gsis_id").pivot("recency", list(range(1, keep + 1)))
            .agg(*[F.first(s).alias(s) for s in stats]))
    return wide.select("gsis_id", *[F.col(f"{k}_{s}").alias(f"{s}_cyr{k}") for s in stats for k in range(1, keep + 1)])


def rookie_model_table(season_features: DataFrame, players: DataFrame, college_wide: DataFrame,
                       keep: int = 4, positions: tuple[str, ...] = tuple(TRACKING_KIND)) -> DataFrame:
    """Rookie-season lines with prior college seasons as ``<stat>_cyr<k>`` columns.

    Keeps players whose position names one of ``positions``, in any case, as
    in ``wr/te``; the position is read from the first column that has one.
    """
    renamed = college_columns(players, college_wide, keep)
    column = resolve_column(season_features, ["position_group", "position", "pos"])
    if column is None:
        raise ValueError("season features have no position column")
    plays_there = reduce(or_, [F.upper(column).contains(p) for p in positions])
    rookies = season_features.where((F.col("rookie") == 1) & plays_there)
    return rookies.join(renamed, rookies["player_id"] == renamed["gsis_id"], "left").drop("gsis_id")


def rookie_board_rows(expected: DataFrame, players: DataFrame, college_wide: DataFrame) -> DataFrame:
    """Players drafted by fantasy managers in their first season, with label, draft places and college columns.

    Board rows are matched to the roster by exact name, position and first
    season; players who share all three have a row each.  The label is null
    where the season has no result or no expectation yet.
    """
    roster = players.select("gsis_id", F.col("display_name").alias("player_fixed"), F.col("position_group").alias("pos_group"),
                            F.col("rookie_season").alias("year"), "draft_number")
    rows = (expected.where(F.col("pos_group").isin(*TRACKING_KIND)).join(roster, ["player_fixed", "pos_group", "year"])
            .join(college_columns(players, college_wide), "gsis_id", "left"))
    rows = rows.withColumn(GAP, F.col("ppr_pg") - F.col("expected_ppr_pg_curr_hist")).withColumnRenamed("year", "merge_year")
    return with_threshold_label(rows).drop(GAP, "split")

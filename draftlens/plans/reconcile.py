"""Published season sheets against the totals of the weekly stat feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions import clean_name, round_half_up
from draftlens.operators.joins import join_with_suffixes


def season_totals_reconcile(results: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per season and cleaned name found in the sheets, the feed or both, with the difference in points.

    ``results`` are the season sheets, whose repeated rows count once;
    ``merged`` the season lines with roster names.  Both sides are summed by
    name before they are joined, so shared names are shown, not multiplied.
    """
    sheet = results.distinct().groupBy(F.col("year").alias("season"), clean_name("player").alias("player_clean")).agg(
        F.count("*").alias("n"), F.sum("games_g").alias("games"), F.sum("fantasy_ppr").alias("ppr"))
    stats = merged.groupBy("season", clean_name("display_name").alias("player_clean")).agg(
        F.count("*").alias("n"), F.sum("games").alias("games"), F.sum("fantasy_points_ppr").alias("ppr"))
    both = join_with_suffixes(sheet, stats, ["season", "player_clean"], "full_outer", ("_sheet", "_stats"), null_safe=True)
    n_sheet, n_stats = (F.coalesce(c, F.lit(0).cast("long")) for c in ("n_sheet", "n_stats"))
    status = F.when(n_stats == 0, "sheet only").when(n_sheet == 0, "stats only").otherwise("both")
    return both.select("season", "player_clean", status.alias("status"), n_sheet.alias("n_sheet"), n_stats.alias("n_stats"), "games_sheet", "games_stats",
                       "ppr_sheet", "ppr_stats", round_half_up(F.col("ppr_stats") - F.col("ppr_sheet")).alias("ppr_diff"))

"""Linking draft boards to season results by cleaned name.

Both sides are first reduced to one row per (year, player_clean) so the
left join cannot fan out: the board side averages duplicate entries, the
results side keeps the best line (largest PPR total).  Deltas compare the
draft-based and result-based ranks and percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.ranking import numbered
from draftlens.operators.schema import require_columns
from draftlens.operators.selection import best_row, top_k_within
from draftlens.session import materialize

BOARD_REQUIRED = ["year", "player_clean", "player_fixed", "pos_group", "avg_num", "adp_rank",
                  "adp_percentile", "adp_percentile_pos"]
RESULTS_REQUIRED = ["year", "player_clean", "pos", "games_g", "fantasy_ppr", "ppr_rank_year",
                    "ppr_percentile_overall", "ppr_percentile_pos"]

LINK_COLUMNS = ["year", "player_clean", "player_fixed", "pos_group", "avg_num", "adp_rank",
                "adp_percentile", "adp_percentile_pos", "fant_pos", "games_g", "fantasy_ppr",
                "ppr_rank_year", "ppr_percentile_overall", "ppr_percentile_pos", "perf_rank_delta",
                "perf_percentile_overall", "perf_percentile_pos", "ppr_vs_pos_year_avg",
                "ppr_vs_year_avg"]


def board_per_key(board: DataFrame) -> DataFrame:
    """One board row per (year, player_clean): means of measures, rank re-rounded (half-even)."""
    require_columns(board, BOARD_REQUIRED, "draft board")
    return (board.groupBy("year", "player_clean")
            .agg(F.min("player_fixed").alias("player_fixed"),
                 F.min("pos_group").alias("pos_group"),
                 F.avg("avg_num").alias("avg_num"),
                 F.bround(F.avg("adp_rank"), 0).cast("long").alias("adp_rank"),
                 F.avg("adp_percentile").alias("adp_percentile"),
                 F.avg("adp_percentile_pos").alias("adp_percentile_pos")))


def results_per_key(results: DataFrame) -> DataFrame:
    """One results row per (year, player_clean): largest PPR, then best rank, more games, pos."""
    require_columns(results, RESULTS_REQUIRED, "season results")
    slim = results.select(*RESULTS_REQUIRED, "player_fixed", "team")
    best = best_row(slim, ["year", "player_clean"],
                    [("fantasy_ppr", "desc"), ("ppr_rank_year", "asc"), ("games_g", "desc"),
                     ("pos", "asc"), ("player_fixed", "asc"), ("team", "asc")])
    return best.select(*RESULTS_REQUIRED)


def adp_results_link(board: DataFrame, results: DataFrame) -> DataFrame:
    """Left join of board keys to result keys with over/under deltas."""
    a = board_per_key(board)
    r = results_per_key(results).withColumnRenamed("pos", "fant_pos")
    df = a.join(r, ["year", "player_clean"], "left")
    df = df.withColumns({
        "perf_rank_delta": F.col("adp_rank") - F.col("ppr_rank_year"),
        "perf_percentile_overall": F.col("ppr_percentile_overall") - F.col("adp_percentile"),
        "perf_percentile_pos": F.col("ppr_percentile_pos") - F.col("adp_percentile_pos"),
    })
    df = materialize(df, "link")  # the means read it again
    # Group means as aggregates joined back on their (small) keys, not windows
    # over a handful of huge year partitions.
    by_pos = (df.where(F.col("pos_group").isNotNull()).groupBy("year", "pos_group")
              .agg(F.avg("fantasy_ppr").alias("_pos_mean")))
    by_year = df.groupBy("year").agg(F.avg("fantasy_ppr").alias("_year_mean"))
    df = df.join(by_pos, ["year", "pos_group"], "left").join(by_year, ["year"], "left")
    df = df.withColumns({
        "ppr_vs_pos_year_avg": F.col("fantasy_ppr") - F.col("_pos_mean"),
        "ppr_vs_year_avg": F.col("fantasy_ppr") - F.col("_year_mean"),
    })
    return df.select(*LINK_COLUMNS)


def year_over_year(board: DataFrame) -> DataFrame:
    """Change of each player's average pick and rank from the previous year's board."""
    a = board_per_key(board).select("year", "player_clean", "avg_num", "adp_rank")
    prev = a.select((F.col("year") + 1).alias("year"), "player_clean",
                    F.col("avg_num").alias("prev_avg"), F.col("adp_rank").alias("prev_adp_rank"))
    df = a.join(prev, ["year", "player_clean"], "left")
    return df.select("year", "player_clean", "avg_num", "prev_avg",
                     (F.col("avg_num") - F.col("prev_avg")).alias("avg_change"),
                     "adp_rank", "prev_adp_rank",
                     (F.col("adp_rank") - F.col("prev_adp_rank")).alias("rank_change"))


def equal_frequency_bins(df: DataFrame, by: list[str], order: list, bins: int, out: str,
                         count_col: str = "_n", middle: str | None = None) -> DataFrame:
    """Quantile bins 1..q (q = min(bins, n)) from the 0-based position i within ``by``.

    bin = max(1, ceil(i q / (n-1))) in integer arithmetic, so float
    edges cannot move a row; sizes differ by at most one.  ``middle`` names a
    column for the share that a row has in the middle of its bin: 1 for the
    middle row, 0.5 for each of two, else 0.
    """
    df = numbered(df.withColumn("_group", F.struct(*by)), ["_group"], order, "_i", count_col).drop("_group")
    n = F.col(count_col)
    q = F.least(F.lit(bins).cast("long"), n)
    ceil_div = F.when(n <= 1, F.lit(1)).otherwise(F.floor((F.col("_i") * q + n - 2) / (n - 1)))
    df = df.withColumn(out, F.greatest(F.lit(1), ceil_div).cast("int"))
    if middle:
        last = F.floor(F.col(out) * (n - 1) / q)
        first = F.when(F.col(out) == 1, 0).otherwise(F.floor((F.col(out) - 1) * (n - 1) / q) + 1)
        away = F.abs(2 * F.col("_i") - first - last)
        df = df.withColumn(middle, F.when(away == 0, 1.0).when(away == 1, 0.5).otherwise(0.0))
    return df.drop("_i")


def adp_tiers(board: DataFrame, tiers: int = 12) -> DataFrame:
    """Up to ``tiers`` equal-frequency draft tiers per (year, position group)."""
    a = board_per_key(board).where(F.col("avg_num").isNotNull() & F.col("pos_group").isNotNull())
    df = equal_frequency_bins(a, ["year", "pos_group"], [F.col("avg_num"), F.col("player_clean")],
                              tiers, "tier", count_col="n_in_group")
    return df.select("year", "pos_group", "player_clean", "avg_num", "tier",
                     F.col("n_in_group").cast("long").alias("n_in_group"))


def season_leaders(link: DataFrame, k: int = 10) -> DataFrame:
    """Each year's k linked players furthest above their position-year mean."""
    df = link.where(F.col("ppr_vs_pos_year_avg").isNotNull())
    top = top_k_within(df, ["year"], [F.col("ppr_vs_pos_year_avg").desc(), F.col("player_clean")], k)
    return top.select("year", "rank", "player_clean", "pos_group", "avg_num", "fantasy_ppr",
                      "ppr_vs_pos_year_avg")

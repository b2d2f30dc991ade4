"""Season fantasy-sheet cleaning and ranking by point-per-reception total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions import fixed_name, letter_code
from draftlens.operators.ranking import percentile_from_rank, rank_within
from draftlens.session import materialize

RESULT_COLUMNS = ["year", "player_fixed", "player_clean", "pos", "pos_group", "team", "games_g",
                  "fantasy_ppr", "ppr_rank_year", "ppr_percentile_overall", "ppr_percentile_pos"]


def results_clean_rank(results: DataFrame) -> DataFrame:
    """Cleaned sheet with the yearly PPR rank (1,1,3 ties) and two percentiles.

    The positional percentile ranks the yearly rank inside (year, group)
    and divides by the group's largest yearly rank, as the sheets are read.
    """
    df = results.select(
        "year",
        fixed_name("player").alias("player_fixed"),
        F.col("fant_pos").alias("pos"),
        letter_code("fant_pos", upper=True).alias("pos_group"),
        F.upper(F.trim(F.col("tm"))).alias("team"),
        "games_g", "fantasy_ppr")
    df = df.withColumn("player_clean", F.lower(F.regexp_replace("player_fixed", r"[.']", "")))
    df = materialize(df, "clean-results")  # each ranking reads it again
    df = rank_within(df, ["year"], "fantasy_ppr", "ppr_rank_year", method="min", ascending=False,
                     max_col="_n")
    df = rank_within(df, ["year", "pos_group"], "ppr_rank_year", "_p", method="min",
                     max_value_col="_m")
    df = df.withColumn("ppr_percentile_overall",
                       percentile_from_rank(F.col("ppr_rank_year"), F.col("_n"), small="null"))
    df = df.withColumn("ppr_percentile_pos",
                       percentile_from_rank(F.col("_p"), F.col("_m"), small="null"))
    return df.select(*RESULT_COLUMNS)

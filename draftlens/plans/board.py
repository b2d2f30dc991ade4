"""Draft-board cleaning and ranking.

A board row is kept when its name looks like a first and a last name; the
average pick is coerced to a number and ranked within the year, overall
and within the position group, with a rank-based percentile (best pick 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions import clean_name, letter_code, to_number
from draftlens.operators.ranking import percentile_from_rank, rank_within
from draftlens.session import materialize

# A board name must look like "First Last" (ASCII letters, '.', "'" and '-').
NAME_SHAPE = r"^[A-Za-z.'-]+\s+[A-Za-z.'-]+"

CLEAN_COLUMNS = ["year", "rank", "player_fixed", "player_clean", "pos", "pos_group", "avg_num",
                 "adp_rank", "adp_percentile", "adp_rank_pos", "adp_percentile_pos"]


def clean_board(adp: DataFrame) -> DataFrame:
    """Filter name shape, derive keys and the numeric average pick (no ranks yet)."""
    return (adp.where(F.coalesce(F.col("player").rlike(NAME_SHAPE), F.lit(False)))
            .select(F.col("year"), F.col("rank"),
                    F.col("player").alias("player_fixed"),
                    clean_name("player").alias("player_clean"),
                    F.col("pos"),
                    letter_code("pos").alias("pos_group"),
                    to_number("avg").alias("avg_num")))


def adp_clean_rank(adp: DataFrame) -> DataFrame:
    """Cleaned board with dense ranks and percentiles per year and per (year, group)."""
    df = materialize(clean_board(adp), "clean-board")  # each ranking reads it again
    df = rank_within(df, ["year"], "avg_num", "adp_rank", method="dense", max_col="_n")
    df = rank_within(df, ["year", "pos_group"], "avg_num", "adp_rank_pos", method="dense",
                     max_col="_n_pos")
    df = df.withColumn("adp_percentile", percentile_from_rank(F.col("adp_rank"), F.col("_n")))
    df = df.withColumn("adp_percentile_pos",
                       percentile_from_rank(F.col("adp_rank_pos"), F.col("_n_pos")))
    return df.select(*CLEAN_COLUMNS)


def board_profile(clean: DataFrame) -> DataFrame:
    """Per-year row counts and ranges of the pick and both percentiles."""
    return (clean.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("avg_num").alias("n_priced"),
                 F.min("avg_num").alias("min_avg"), F.max("avg_num").alias("max_avg"),
                 F.min("adp_percentile").alias("min_pct"), F.max("adp_percentile").alias("max_pct"),
                 F.min("adp_percentile_pos").alias("min_pct_pos"),
                 F.max("adp_percentile_pos").alias("max_pct_pos")))


def duplicate_keys(clean: DataFrame) -> DataFrame:
    """Cleaned-name keys occurring more than once in a year: the linkage ambiguity."""
    return (clean.groupBy("year", "player_clean")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("player_fixed").alias("n_names"),
                 F.min("avg_num").alias("min_avg"), F.max("avg_num").alias("max_avg"))
            .where(F.col("n_rows") > 1))

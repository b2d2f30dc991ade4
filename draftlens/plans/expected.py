"""Expected points per game from draft position.

``ppr_pg`` is the season PPR total per game played.  For each linked row of
position group g in year t the *leak-safe* expectation is read off a curve
fitted only on rows of g from years before t; the *within-slice* curve is
fitted on the row's own (year, group).  Training sets of every target year
are built at once by pairing each row with the later board years of its
group (a bounded fan-out: one copy per later board year), and all keys are
fitted in the same jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.operators.curves import binned_knots, interpolate, interpolate_few
from draftlens.operators.lowess import lowess_knots
from draftlens.operators.ranking import exact_quantiles
from draftlens.session import materialize

MIN_PAIRS = 25
BINS = 12
FRAC = 0.3
ROBUST_ROUNDS = 3
FANTASY_GROUPS = ["QB", "RB", "WR", "TE"]
# What curves and the tables made from them read of the link.
POINT_COLUMNS = ["year", "player_clean", "player_fixed", "pos_group", "avg_num", "ppr_pg"]


def with_ppg(link: DataFrame) -> DataFrame:
    """Add ``ppr_pg``: PPR total over games, null unless games > 0."""
    return link.withColumn("ppr_pg", F.when(F.col("games_g") > 0,
                                            F.col("fantasy_ppr") / F.col("games_g")))


def _valid_pairs(df: DataFrame) -> DataFrame:
    return df.where(F.col("pos_group").isNotNull() & F.col("avg_num").isNotNull()
                    & F.col("ppr_pg").isNotNull())


def history_training_pairs(df: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """(pos_group, target year) -> pairs of that group from strictly earlier years.

    The target list is one row per (group, year) of ``asked``, by default of the whole board.
    """
    asked = df if asked is None else asked
    targets = (asked.where(F.col("pos_group").isNotNull()).select("pos_group", F.col("year").alias("_t"))
               .distinct())
    pairs = _valid_pairs(df).select("pos_group", F.col("year").alias("_y"), "avg_num", "ppr_pg")
    # the pairs of each year tell which targets have enough of them, before any pair is copied
    sizes = pairs.groupBy("pos_group", "_y").agg(F.count(F.lit(1)).alias("_cnt"))
    targets = (targets.join(sizes, "pos_group").where(F.col("_y") < F.col("_t")).groupBy("pos_group", "_t")
               .agg(F.sum("_cnt").alias("_cnt")).where(F.col("_cnt") >= MIN_PAIRS).drop("_cnt"))
    expanded = pairs.join(F.broadcast(targets), "pos_group").where(F.col("_y") < F.col("_t"))
    return expanded.select("pos_group", F.col("_t").alias("year"), "avg_num", "ppr_pg")


def slice_pairs(df: DataFrame) -> DataFrame:
    """Pairs of each (year, group) slice with at least the minimum count."""
    pairs = _valid_pairs(df).select("pos_group", "year", "avg_num", "ppr_pg")
    counts = pairs.groupBy("pos_group", "year").agg(F.count(F.lit(1)).alias("_cnt")).where(F.col("_cnt") >= MIN_PAIRS)
    return pairs.join(counts.drop("_cnt"), ["pos_group", "year"])


def _evaluate(df: DataFrame, knots: DataFrame, out: str) -> DataFrame:
    return interpolate(df, knots, ["pos_group", "year"], "avg_num", out)


def expected_binned_history(link: DataFrame) -> DataFrame:
    df = with_ppg(link)
    knots = binned_knots(history_training_pairs(df), ["pos_group", "year"], "avg_num", "ppr_pg", BINS)
    out = interpolate_few(df, knots, ["pos_group", "year"], "avg_num", "expected_ppr_pg_curr_hist")
    return out.select("year", "player_clean", "pos_group", "avg_num", "ppr_pg",
                      "expected_ppr_pg_curr_hist")


def expected_within_slice(link: DataFrame) -> DataFrame:
    df = with_ppg(link)
    knots = binned_knots(slice_pairs(df), ["pos_group", "year"], "avg_num", "ppr_pg", BINS)
    out = interpolate_few(df, knots, ["pos_group", "year"], "avg_num", "expected_ppr_pg_slice")
    return out.select("year", "player_clean", "pos_group", "avg_num", "ppr_pg",
                      "expected_ppr_pg_slice")


def draft_points(link: DataFrame) -> DataFrame:
    """The draft place and points per game of each linked row, written since the curves read them several times."""
    return materialize(with_ppg(link).select(*POINT_COLUMNS), "draft-points")


def lowess_history(df: DataFrame, asked: Column | None = None) -> DataFrame:
    """Rows of ``df`` (:func:`draft_points`) plus the leak-safe LOWESS expectation; only the rows that meet ``asked`` and their curves if given."""
    rows = df if asked is None else df.where(asked)
    knots = lowess_knots(history_training_pairs(df, rows), ["pos_group", "year"], "avg_num", "ppr_pg",
                         frac=FRAC, iterations=ROBUST_ROUNDS)
    return _evaluate(rows, knots, "expected_ppr_pg_curr_hist")


def has_gap() -> Column:
    """Rows that the history table can hold: a board without results yet has no gap to its expectation."""
    return F.col("pos_group").isin(*FANTASY_GROUPS) & F.col("avg_num").isNotNull() & F.col("ppr_pg").isNotNull()


def lowess_where_played(points: DataFrame) -> DataFrame:
    """:func:`lowess_history` of all rows with a position group; the expectation is null where no result can be set against it."""
    return lowess_history(points, has_gap()).unionByName(points.where(~has_gap()), allowMissingColumns=True)


def expected_lowess_history(link: DataFrame) -> DataFrame:
    out = lowess_history(draft_points(link))
    return out.select("year", "player_clean", "pos_group", "avg_num", "ppr_pg",
                      "expected_ppr_pg_curr_hist")


def season_length(year_col: str = "year"):
    """Games per season: 16 for 2000-2020, 17 otherwise."""
    return F.when(F.col(year_col).between(2000, 2020), F.lit(16)).otherwise(F.lit(17))


def expected_points(link: DataFrame) -> DataFrame:
    """The expected-points table: leak-safe and previous-season expectations, season scaled.

    Both curve families (earlier-years and same-slice) are fitted in one
    LOWESS run keyed by (family, group, year), and both are evaluated in one
    interpolation pass.
    """
    df = draft_points(link)
    keys = ["_curve", "pos_group", "year"]
    pairs = (history_training_pairs(df).withColumn("_curve", F.lit("hist"))
             .unionByName(slice_pairs(df).withColumn("_curve", F.lit("slice"))))
    knots = lowess_knots(pairs, keys, "avg_num", "ppr_pg", frac=FRAC, iterations=ROBUST_ROUNDS)
    points = (df.withColumn("_curve", F.explode(F.array(F.lit("hist"), F.lit("slice")))))
    evald = interpolate(points, knots, keys, "avg_num", "_e")
    cur = (evald.where(F.col("_curve") == "hist").drop("_curve")
           .withColumnRenamed("_e", "expected_ppr_pg_curr_hist"))
    prev = (evald.where(F.col("_curve") == "slice")
            .select((F.col("year") + 1).alias("year"), "player_clean",
                    F.col("_e").alias("expected_ppr_pg_prev")))
    out = cur.join(prev, ["year", "player_clean"], "left")
    length = season_length()
    table = out.select(
        "year", "player_clean", "player_fixed", "pos_group", "avg_num", "ppr_pg",
        "expected_ppr_pg_curr_hist", "expected_ppr_pg_prev",
        (F.col("expected_ppr_pg_curr_hist") * length).alias("expected_ppr_season_curr_hist"),
        (F.col("expected_ppr_pg_prev") * length).alias("expected_ppr_season_prev"),
        (F.col("ppr_pg") * length).alias("actual_ppr_season_std"))
    return materialize(table, "expected-points")


def history_table(expected: DataFrame) -> DataFrame:
    """Actual per-game points against the leak-safe expectation, four fantasy groups."""
    gap = F.col("ppr_pg") - F.col("expected_ppr_pg_curr_hist")
    return (expected.where(F.col("pos_group").isin(*FANTASY_GROUPS))
            .select("player_fixed", "pos_group", F.col("year").alias("merge_year"),
                    gap.alias("per_game_perf_rel_expectations"),
                    F.col("avg_num").alias("avg_adp"), F.col("ppr_pg").alias("ppg_fantasy_ppr"))
            .where(F.col("per_game_perf_rel_expectations").isNotNull()))


def position_year_quantiles(rows: DataFrame) -> DataFrame:
    """Exact 20/50/80th percentiles of ppr_pg per (year, group), linear interpolation."""
    df = rows.where(F.col("pos_group").isNotNull() & F.col("ppr_pg").isNotNull())
    sizes = df.groupBy("year", "pos_group").agg(F.count(F.lit(1)).alias("n"))
    out = sizes.join(exact_quantiles(df, ["year", "pos_group"], "ppr_pg", [0.2, 0.5, 0.8], "_q"), ["year", "pos_group"])
    return out.select("year", "pos_group", "n", F.col("_q")[0].alias("p20"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p80"))

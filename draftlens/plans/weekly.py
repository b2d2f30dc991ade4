"""Weekly player statistics: validation, current-state upsert, season roll-ups.

The feed delivers exact repeats, restatements (same player-week, later
``loaded_at``) and late rows.  The current state keeps, per player-week,
the latest version; ``n_versions`` counts the distinct rows delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from draftlens.operators.selection import best_row
from draftlens.sources.tables import SCHEMAS, WEEKLY_COUNT_COLUMNS

WEEK_KEY = ["player_id", "season", "week", "season_type"]
WEEKLY_COLUMNS = [f.name for f in SCHEMAS["weekly_stats"].fields]

SEASON_SUMS = ["completions", "attempts", "passing_yards", "passing_tds", "interceptions",
               "carries", "rushing_yards", "rushing_tds", "receptions", "targets",
               "receiving_yards", "receiving_tds", "fumbles_lost", "fantasy_points",
               "fantasy_points_ppr"]
SEASON_MEASURES = ["games"] + SEASON_SUMS
EPOCH = "1970-01-01 00:00:00"
DOUBLE_SUMS = {"passing_yards", "rushing_yards", "receiving_yards", "fantasy_points",
               "fantasy_points_ppr"}


def _version_rank_key() -> Column:
    """Ascending struct: latest loaded_at, then larger PPR, then larger standard points (nulls last).

    Versions still tied after those (rows differing only elsewhere) are
    ordered by completeness -- fewer null fields first -- and then by the
    row's values, so the choice never depends on arrival order.
    """
    # Times without a zone are compared as they are: the session's zone would repeat or skip hours when clocks change.
    age = F.lit(EPOCH).cast("timestamp_ntz") - F.col("loaded_at")
    fields = [F.col("loaded_at").isNull().alias("n0"), F.coalesce(age, F.make_dt_interval()).alias("v0")]
    for i, name in enumerate(["fantasy_points_ppr", "fantasy_points"], 1):
        c = F.col(name)
        fields += [c.isNull().alias(f"n{i}"), ~F.coalesce(F.isnan(c), F.lit(False)).alias(f"m{i}"),  # NaN is the largest number
                   F.coalesce(-c, F.lit(0.0)).alias(f"v{i}")]
    rest = [c for c in WEEKLY_COLUMNS if c not in WEEK_KEY]
    fields.append(sum((F.col(c).isNull().cast("int") for c in rest), F.lit(0)).alias("nulls"))
    fields.append(F.struct(*[F.col(c) for c in rest]).alias("row"))
    return F.struct(*fields)


def current_state(rows: DataFrame) -> DataFrame:
    """Latest version per player-week plus ``n_versions`` (distinct rows of the key).

    Exact repeats collapse in a partial aggregate before the shuffle; the
    result does not depend on arrival order or batching.  The latest version is
    the minimum of rank keys, which end with their row.  A minimum ignores
    repeats, so where ``n_versions`` is not used Spark doesn't shuffle all rows
    to remove them.
    """
    doubles = {f.name for f in SCHEMAS["weekly_stats"].fields if f.dataType == DoubleType()}
    distinct_rows = rows.select(*[(F.col(c) + 0.0 if c in doubles else F.col(c)).alias(c) for c in WEEKLY_COLUMNS]).dropDuplicates()  # -0.0 is 0.0
    best = (distinct_rows.groupBy(*WEEK_KEY)
            .agg(F.min(_version_rank_key()).alias("_v"),
                 F.count(F.lit(1)).alias("n_versions")))
    return best.select(*[F.col(c) if c in WEEK_KEY else F.col("_v.row." + c).alias(c)
                         for c in WEEKLY_COLUMNS], "n_versions")


def merge_versions(rows: DataFrame) -> DataFrame:
    """One row per player-week from rows that each stand for some versions.

    ``versions`` holds the hashes of those versions; they are united, so rows
    that were merged before can be merged again, in any order and repeatedly.
    """
    rest = [c for c in WEEKLY_COLUMNS if c not in WEEK_KEY]
    best = rows.groupBy(*WEEK_KEY).agg(F.min_by(F.struct(*rest), _version_rank_key()).alias("_v"), F.collect_set("versions").alias("versions"))
    return best.select(*[F.col(c) if c in WEEK_KEY else F.col(f"_v.{c}") for c in WEEKLY_COLUMNS], F.array_distinct(F.flatten("versions")).alias("versions"))


# Consistency rules, tested in order; the first broken one is reported.
def validation_reason() -> Column:
    counts = WEEKLY_COUNT_COLUMNS
    negative = None
    for c in counts:
        term = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = term if negative is None else negative | term
    return (F.when(~F.coalesce(F.col("week").between(1, 22), F.lit(False)), F.lit("week"))
            .when(~F.coalesce(F.col("season_type").isin("REG", "POST"), F.lit(False)),
                  F.lit("season_type"))
            .when(negative, F.lit("negative"))
            .when(F.coalesce(F.col("completions") > F.col("attempts"), F.lit(False)),
                  F.lit("completions"))
            .when(F.coalesce(F.col("receptions") > F.col("targets"), F.lit(False)),
                  F.lit("receptions"))
            .when(F.col("fantasy_points").isNull() | F.col("fantasy_points_ppr").isNull(),
                  F.lit("points")))


def validate_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into (clean, quarantine); quarantine carries the reason."""
    tagged = rows.withColumn("reason", validation_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


def quarantine_report(rows: DataFrame) -> DataFrame:
    _, bad = validate_rows(rows)
    return bad.select("player_id", "season", "week", "season_type", "loaded_at", "reason")


def late_arrivals(rows: DataFrame, late_days: int = 7) -> DataFrame:
    """Per (season, week, type): distinct rows, keys, late rows, restated keys, max delay."""
    grp = ["season", "week", "season_type"]
    d = rows.select(*WEEKLY_COLUMNS).dropDuplicates()
    first = d.groupBy(*grp).agg(F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    per_key = d.groupBy(*grp, "player_id").agg(F.count(F.lit(1)).alias("_versions"))
    restated = per_key.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_versions") > 1).alias("n_restated"))
    late_limit = F.col("_first") + F.make_dt_interval(F.lit(late_days))
    counts = (d.join(first, grp)
              .groupBy(*grp)
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(F.col("loaded_at") > late_limit).alias("n_late"),
                   F.first("_first").alias("_first"), F.first("_last").alias("_last")))
    delay = F.extract(F.lit("DAY"), F.col("_last") - F.col("_first"))
    return (counts.join(restated, grp)
            .select(*grp, "n_rows", "n_keys", "n_late", "n_restated",
                    delay.cast("long").alias("max_delay_days")))


def season_rollup(state: DataFrame) -> DataFrame:
    """One regular-season line per (player_id, season); names and club from the latest week."""
    reg = state.where(F.col("season_type") == "REG")
    aggs = [F.count(F.lit(1)).alias("games")]
    for c in SEASON_SUMS:
        s = F.sum(c)
        aggs.append((s.cast("double") if c in DOUBLE_SUMS else s.cast("long")).alias(c))
    # One aggregate each, so that those a job doesn't use are not shuffled.
    last = {"display_name": "player_display_name", "position": "position", "recent_team": "recent_team"}
    aggs += [F.max_by(c, "week").alias(name) for name, c in last.items()]
    return reg.groupBy("player_id", "season").agg(*aggs).select("player_id", "season", *last, *SEASON_MEASURES)


def roster_season_merge(rollup: DataFrame, players: DataFrame) -> DataFrame:
    """Season lines with roster facts (inner join on id) and the rookie-season flag."""
    roster = players.select(F.col("gsis_id").alias("player_id"),
                            F.col("display_name").alias("_roster_name"),
                            "position_group", "rookie_season", "college_name", "draft_number")
    df = rollup.join(roster, "player_id", "inner")
    rookie = F.coalesce((F.col("rookie_season") == F.col("season")).cast("int"), F.lit(0))
    return df.select("player_id", "season", F.col("_roster_name").alias("display_name"),
                     "position_group", "rookie_season", "college_name", "draft_number",
                     rookie.alias("rookie"), "games", "passing_yards", "rushing_yards",
                     "receiving_yards", "fantasy_points_ppr")


def roster_season_features(rollup: DataFrame, players: DataFrame) -> DataFrame:
    """Like ``roster_season_merge`` but keeping every season measure (model features)."""
    roster = players.select(F.col("gsis_id").alias("player_id"),
                            F.col("display_name").alias("_roster_name"),
                            "position_group", "rookie_season")
    df = rollup.drop("display_name").join(roster, "player_id", "inner")
    rookie = F.coalesce((F.col("rookie_season") == F.col("season")).cast("int"), F.lit(0))
    return df.select("player_id", "season", F.col("_roster_name").alias("display_name"),
                     "position_group", rookie.alias("rookie"), *SEASON_MEASURES)


def unpivot_season(rollup: DataFrame) -> DataFrame:
    """Long form: one row per (player, season, measure), value as double, nulls kept."""
    wide = rollup.select("player_id", "season", *[F.col(c).cast("double").alias(c)
                                                  for c in SEASON_MEASURES])
    return wide.unpivot(["player_id", "season"], SEASON_MEASURES, "stat", "value")


def repivot_season(long: DataFrame) -> DataFrame:
    """Inverse of ``unpivot_season`` (values stay doubles)."""
    return (long.groupBy("player_id", "season")
            .pivot("stat", SEASON_MEASURES).agg(F.first("value")))


def distinct_players_approx(rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct player count per (season, club) with exact row counts."""
    return (rows.groupBy("season", "recent_team")
            .agg(F.approx_count_distinct("player_id", rsd).alias("approx_players"),
                 F.count(F.lit(1)).alias("n_rows")))


def ppg_quantiles_approx(state: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 20/50/80th percentiles of weekly PPR points per (season, position)."""
    df = state.where((F.col("season_type") == "REG") & F.col("fantasy_points_ppr").isNotNull())
    q = F.percentile_approx("fantasy_points_ppr", [0.2, 0.5, 0.8], accuracy)
    out = df.groupBy("season", "position").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("season", "position", "n", F.col("_q")[0].alias("q20"),
                      F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q80"))

"""The served tables, their views, and the parameterised questions answered from them.

``predictions`` (the ensemble for the scored year) and ``history`` (actual
against expected per game) are written as catalog tables; three views sit on
top: ``v_predictions``, ``v_history`` and ``v_adp`` (the draft positions of
both, stacked).  Each question is a function of its parameters returning a
DataFrame; Catalyst pushes the filters through the views and the union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.selection import top_k

SCORED_YEAR = 2025
PROB_COLS = ["average_probability_over", "average_probability_under", "average_probability_neutral"]

V_PREDICTIONS_SQL = """
CREATE OR REPLACE TEMP VIEW v_predictions AS
SELECT player_fixed AS player, team_name AS team, position, merge_year AS year, avg_adp,
       average_probability_over, average_probability_under, average_probability_neutral
FROM predictions
"""
V_HISTORY_SQL = """
CREATE OR REPLACE TEMP VIEW v_history AS
SELECT player_fixed AS player, pos_group AS position, merge_year AS year,
       per_game_perf_rel_expectations AS ppg_diff, avg_adp, ppg_fantasy_ppr
FROM history
"""
V_ADP_SQL = """
CREATE OR REPLACE TEMP VIEW v_adp AS
SELECT player, position, year, CAST(avg_adp AS DOUBLE) AS adp, 'predictions' AS source
FROM v_predictions WHERE avg_adp IS NOT NULL
UNION ALL
SELECT player, position, year, CAST(avg_adp AS DOUBLE) AS adp, 'history' AS source
FROM v_history WHERE avg_adp IS NOT NULL
"""
VIEW_NAMES = ["v_predictions", "v_history", "v_adp"]


def v_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(F.col("player_fixed").alias("player"), F.col("team_name").alias("team"),
                              "position", F.col("merge_year").alias("year"), "avg_adp", *PROB_COLS)


def v_history(history: DataFrame) -> DataFrame:
    return history.select(F.col("player_fixed").alias("player"), F.col("pos_group").alias("position"),
                          F.col("merge_year").alias("year"),
                          F.col("per_game_perf_rel_expectations").alias("ppg_diff"),
                          "avg_adp", "ppg_fantasy_ppr")


def v_adp(vp: DataFrame, vh: DataFrame) -> DataFrame:
    def part(df, source):
        return (df.where(F.col("avg_adp").isNotNull())
                .select("player", "position", "year", F.col("avg_adp").cast("double").alias("adp"),
                        F.lit(source).alias("source")))
    return part(vp, "predictions").unionByName(part(vh, "history"))


def load_serving_tables(spark: SparkSession, predictions: DataFrame, history: DataFrame,
                        location: str) -> DataFrame:
    """Create or replace the two tables and the three views; return v_adp.

    Each load writes its tables to new folders below ``location`` and points
    the catalog entries (external tables) at them, so replacing a table never
    deletes the files of the previous load.
    """
    import uuid
    load_id = uuid.uuid4().hex[:12]
    for name, df in (("predictions", predictions), ("history", history)):
        path = f"{location}/{name}-{load_id}"
        df.write.mode("errorifexists").parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    for sql in (V_PREDICTIONS_SQL, V_HISTORY_SQL, V_ADP_SQL):
        spark.sql(sql)
    return served_view(spark, "v_adp")


def require_views(spark: SparkSession, names: list[str] = VIEW_NAMES) -> None:
    """Refuse to answer before the views exist."""
    missing = [n for n in names if not spark.catalog.tableExists(n)]
    if missing:
        raise RuntimeError(f"serving views not loaded: {', '.join(missing)}")


def served_view(spark: SparkSession, name: str) -> DataFrame:
    """One of the served views, once all of them are loaded."""
    require_views(spark)
    return spark.table(name)


# ---- questions ---------------------------------------------------------------------------

def _position(df: DataFrame, position: str | None) -> DataFrame:
    return df if position is None else df.where(F.col("position") == position)


def top_over(vh: DataFrame, year: int = 2020, k: int = 10, position: str | None = None) -> DataFrame:
    """Top k over-performers of a past year by per-game gap to expectation."""
    df = _position(vh.where((F.col("year") == year) & F.col("ppg_diff").isNotNull()), position)
    out = top_k(df, [F.col("ppg_diff").desc(), F.col("player"), F.col("position")], k)
    return out.select("rank", "player", "position", "year", "avg_adp", "ppg_diff", "ppg_fantasy_ppr")


def top_under(vh: DataFrame, year: int = 2020, k: int = 10, position: str | None = None) -> DataFrame:
    """Top k under-performers of a past year."""
    df = _position(vh.where((F.col("year") == year) & F.col("ppg_diff").isNotNull()), position)
    out = top_k(df, [F.col("ppg_diff").asc(), F.col("player"), F.col("position")], k)
    return out.select("rank", "player", "position", "year", "avg_adp", "ppg_diff", "ppg_fantasy_ppr")


def predicted_top(vp: DataFrame, direction: str = "over", k: int = 10, position: str | None = None,
                  adp_below: float | None = None) -> DataFrame:
    """Top k predicted over- (or under-) performers of the scored year."""
    if direction not in ("over", "under"):
        raise ValueError("direction must be 'over' or 'under'")
    prob = f"average_probability_{direction}"
    df = _position(vp.where(F.col(prob).isNotNull()), position)
    if adp_below is not None:
        df = df.where(F.col("avg_adp") < adp_below)
    out = top_k(df, [F.col(prob).desc(), F.col("avg_adp").asc(), F.col("player").asc()], k)
    return out.select("rank", "player", "team", "position", "avg_adp", *PROB_COLS)


def top_performers(vp: DataFrame, vh: DataFrame, year: int, k: int = 10, position: str | None = None,
                   direction: str = "over") -> DataFrame:
    """Year routing: the scored year is answered from predictions, past years from history."""
    if year == SCORED_YEAR:
        return predicted_top(vp, direction, k, position)
    return (top_over if direction == "over" else top_under)(vh, year, k, position)


def _exact_else_contains(df: DataFrame, name: str) -> DataFrame:
    """Rows whose player equals ``name``; if there are none, rows containing it (case-sensitive)."""
    found = df.where(F.col("player").contains(name)).withColumn("_exact", F.col("player") == name)
    any_exact = found.agg(F.max("_exact")).scalar()
    return found.where(F.col("_exact") | ~any_exact).drop("_exact")


LOOKUP_COLUMNS = ["player", "position", "year", "avg_adp", "ppg_diff", "ppg_fantasy_ppr", *PROB_COLS]


def player_lookup(vp: DataFrame, vh: DataFrame, name: str, year: int) -> DataFrame:
    """How a named player did (past year) or is predicted to do (scored year)."""
    src = vp if year == SCORED_YEAR else vh
    rows = _exact_else_contains(src.where(F.col("year") == year), name)
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("double").alias(c)
                         for c in LOOKUP_COLUMNS])


def adp_history(vadp: DataFrame, name: str, first_year: int, last_year: int) -> DataFrame:
    """A player's draft position over a span of years, in year order."""
    rows = _exact_else_contains(vadp.where(F.col("year").between(first_year, last_year)), name)
    return rows.select("player", "position", "year", "adp").orderBy("year", "player", "position")


def adp_series_feed(history_rows: DataFrame) -> DataFrame:
    """Line-chart feed: one numeric point per year (mean when several rows share it)."""
    return (history_rows.where(F.col("adp").isNotNull()).groupBy("year")
            .agg(F.avg("adp").alias("adp"), F.count(F.lit(1)).alias("n")).orderBy("year"))


def chart_scatter_feed(vh: DataFrame, year: int = 2020, position: str | None = None) -> DataFrame:
    """Scatter feed: draft position against per-game gap for one past year."""
    df = _position(vh.where(F.col("year") == year), position)
    df = df.where(F.col("avg_adp").isNotNull() & F.col("ppg_diff").isNotNull())
    return df.select("player", "position", F.col("avg_adp").alias("x"), F.col("ppg_diff").alias("y"))


def chart_bars_feed(vp: DataFrame, k: int = 50) -> DataFrame:
    """Bar feed: the k players most likely to over-perform with all three probabilities."""
    df = vp.where(F.col("average_probability_over").isNotNull())
    out = top_k(df, [F.col("average_probability_over").desc(), F.col("avg_adp").asc(),
                     F.col("player").asc()], k)
    return out.select("rank", "player", "position", *PROB_COLS)


PAYLOAD_PRIORITY = ["player", "position", "year", "avg_adp", "ppg_diff", *PROB_COLS]


def answer_payload(answer: DataFrame, order: list[Column], max_rows: int = 30,
                   priority: list[str] = PAYLOAD_PRIORITY, fallback_width: int = 10) -> DataFrame:
    """Compact JSON rows for the summariser: chosen columns of at most ``max_rows`` rows."""
    cols = [c for c in priority if c in answer.columns] or answer.columns[:fallback_width]
    rows = top_k(answer, order, max_rows, rank_col="seq")
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return rows.select("seq", payload.alias("payload"))

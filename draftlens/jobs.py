"""Entry points: each job takes a session and a data folder and returns a DataFrame.

The data folder holds the input tables as ``<name>.parquet``.  Jobs chain
the plans of ``draftlens.plans`` lazily; nothing runs until the caller acts
on the result.  Jobs that have to materialise (streams, model fits, served
tables) write below ``spark.checkpoint.dir`` in a fresh folder per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.plans import (board, college, depth, expected, features, labels, linkage, plays, probs,
                             reconcile, results, roster, serving, snaps, weekly)
from draftlens.session import materialize, scratch_path
from draftlens.sources.board_lines import BOARD_COLUMNS, ingest_board_files, parse_board_lines
from draftlens.sources.college_records import FIELDS, ingest_college_records
from draftlens.sources.files import read_lines
from draftlens.sources.season_sheets import NUMBER_COLUMNS, TEXT_NAMES, ingest_season_sheets
from draftlens.sources.tables import Tables, table_path


# ---- shared stages -----------------------------------------------------------------------

def clean_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.adp_clean_rank(Tables(spark, data_dir).adp_rankings)


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.results_clean_rank(Tables(spark, data_dir).season_results)


def linked(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.adp_results_link(clean_board(spark, data_dir), clean_results(spark, data_dir))


def expected_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected.expected_points(linked(spark, data_dir))


def history(spark: SparkSession, data_dir: str, needed: Column | None = None) -> DataFrame:
    """The written history table, or its rows that meet ``needed``, a condition on the draft points."""
    return history_rows(expected.draft_points(linked(spark, data_dir)), needed)


def history_rows(points: DataFrame, needed: Column | None = None) -> DataFrame:
    """The history table from written draft points.  Only curves that its rows need are fitted."""
    asked = expected.has_gap() if needed is None else expected.has_gap() & needed
    return materialize(expected.history_table(expected.lowess_history(points, asked)), "history")


def weekly_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.current_state(Tables(spark, data_dir).weekly_stats)


def season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.season_rollup(weekly_current(spark, data_dir))


def season_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.roster_season_merge(season_lines(spark, data_dir), Tables(spark, data_dir).players)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return probs.prob_ensemble(Tables(spark, data_dir).draft_probs)


def views(spark: SparkSession, data_dir: str):
    vp = serving.v_predictions(predictions(spark, data_dir))
    vh = serving.v_history(history(spark, data_dir))
    return vp, vh


# ---- draft boards and results ------------------------------------------------------------

def adp_board_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _, _ = parse_board_lines(Tables(spark, data_dir).adp_lines)
    return parsed


def load_board_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The typed board of all CSV files in a folder, with the encoding of each file.

    The board, the lines set aside and the counts per file are written below the scratch folder.
    """
    paths = ingest_board_files(read_lines(spark, folder), scratch_path(spark, "board-folder"))
    columns = [c for c in BOARD_COLUMNS if c not in ("file_name", "line_no")]
    return spark.read.parquet(paths["board"]).select("file_name", "encoding", *columns)


def season_sheet_ingest(spark, data_dir):
    """The raw season sheets as one typed table, written by year."""
    paths = ingest_season_sheets(Tables(spark, data_dir).season_sheets, scratch_path(spark, "season-sheets"))
    return spark.read.parquet(paths["sheets"]).select("file_name", "row_no", "year", "header_rows", *TEXT_NAMES, *NUMBER_COLUMNS)


def season_totals_reconcile(spark, data_dir):
    return reconcile.season_totals_reconcile(Tables(spark, data_dir).season_results, season_merged(spark, data_dir))


def adp_clean_rank(spark, data_dir):
    return clean_board(spark, data_dir)


def board_profile(spark, data_dir):
    return board.board_profile(clean_board(spark, data_dir))


def adp_duplicate_keys(spark, data_dir):
    return board.duplicate_keys(board.clean_board(Tables(spark, data_dir).adp_rankings))


def results_clean_rank(spark, data_dir):
    return clean_results(spark, data_dir)


def adp_results_link(spark, data_dir):
    return linked(spark, data_dir)


def adp_year_over_year(spark, data_dir):
    return linkage.year_over_year(clean_board(spark, data_dir))


def adp_tiers(spark, data_dir):
    return linkage.adp_tiers(clean_board(spark, data_dir))


def season_leaders(spark, data_dir):
    return linkage.season_leaders(linked(spark, data_dir))


# ---- expectations --------------------------------------------------------------------------

def expected_binned_history(spark, data_dir):
    return expected.expected_binned_history(linked(spark, data_dir))


def expected_within_slice(spark, data_dir):
    return expected.expected_within_slice(linked(spark, data_dir))


def expected_lowess_history(spark, data_dir):
    return expected.expected_lowess_history(linked(spark, data_dir))


def expected_points_job(spark, data_dir):
    return expected_table(spark, data_dir)


def history_table(spark, data_dir):
    return history(spark, data_dir)


def position_year_quantiles(spark, data_dir):
    return expected.position_year_quantiles(expected.with_ppg(linked(spark, data_dir)))


# ---- labels ----------------------------------------------------------------------------------

def label_threshold(spark, data_dir):
    return labels.label_threshold(history(spark, data_dir))


def label_asymmetric(spark, data_dir):
    return labels.label_asymmetric(history(spark, data_dir, F.col("pos_group") == "WR"))


def label_train_percentile(spark, data_dir):
    return labels.label_train_percentile(history(spark, data_dir))


def label_year_percentile(spark, data_dir):
    return labels.label_year_percentile(history(spark, data_dir))


def time_split_counts(spark, data_dir):
    return labels.time_split_counts(labels.label_threshold(history(spark, data_dir)))


def class_weights(spark, data_dir):
    return labels.class_weights(labels.label_threshold(history(spark, data_dir)))


def label_agreement_matrix(spark, data_dir):
    return labels.label_agreement_matrix(history(spark, data_dir))


def label_agreement_report(spark, data_dir):
    return labels.label_agreement_report(history(spark, data_dir))


# ---- weekly statistics --------------------------------------------------------------------

def weekly_stats_upsert(spark, data_dir):
    return weekly_current(spark, data_dir)


def stats_row_validation(spark, data_dir):
    return weekly.quarantine_report(Tables(spark, data_dir).weekly_stats)


def late_arrivals_report(spark, data_dir):
    return weekly.late_arrivals(Tables(spark, data_dir).weekly_stats)


def season_stats_rollup(spark, data_dir):
    return season_lines(spark, data_dir)


def roster_season_merge(spark, data_dir):
    return season_merged(spark, data_dir)


def unpivot_season_stats(spark, data_dir):
    return weekly.unpivot_season(season_lines(spark, data_dir))


def distinct_players_approx(spark, data_dir):
    return weekly.distinct_players_approx(Tables(spark, data_dir).weekly_stats)


def ppg_quantiles_approx(spark, data_dir):
    return weekly.ppg_quantiles_approx(weekly_current(spark, data_dir))


def imputer_fit(spark, data_dir):
    return features.imputer_fit(season_lines(spark, data_dir))


def correlation_matrix(spark, data_dir):
    return features.correlation_matrix(season_lines(spark, data_dir))


def feature_prune(spark, data_dir):
    return features.feature_prune(season_lines(spark, data_dir))


# ---- roster, tracking, masters -----------------------------------------------------------

def roster_ingest(spark, data_dir):
    return roster.roster_ingest(Tables(spark, data_dir).players)


def tracking_season_totals(spark, data_dir):
    return roster.tracking_season_totals(Tables(spark, data_dir).tracking_stats)


def passing_master(spark, data_dir):
    return roster.passing_master(season_merged(spark, data_dir), Tables(spark, data_dir).tracking_stats)


def rushing_master(spark, data_dir):
    return roster.rushing_master(season_merged(spark, data_dir), Tables(spark, data_dir).tracking_stats)


def receiving_master(spark, data_dir):
    return roster.receiving_master(season_merged(spark, data_dir), Tables(spark, data_dir).tracking_stats)


def name_id_crosswalk(spark, data_dir):
    return roster.name_id_crosswalk(clean_results(spark, data_dir), Tables(spark, data_dir).players)


# ---- snaps, depth charts, college ---------------------------------------------------------

def snap_share_season(spark, data_dir):
    return snaps.snap_share_season(Tables(spark, data_dir).snap_counts)


def snap_share_quantiles_approx(spark, data_dir):
    return snaps.snap_share_quantiles_approx(snap_share_season(spark, data_dir))


def play_value_season(spark, data_dir):
    """Season features from play-by-play data, written and read back."""
    return materialize(plays.play_value_season(Tables(spark, data_dir).plays), "play-value")


def depth_chart_weekly(spark, data_dir):
    return depth.depth_chart_weekly(Tables(spark, data_dir).depth_charts)


def depth_chart_stability(spark, data_dir):
    return depth.depth_chart_stability(depth_chart_weekly(spark, data_dir))


def college_ingest(spark, data_dir):
    return college.college_ingest(Tables(spark, data_dir).college_stats)


def college_record_ingest(spark, data_dir):
    """College records of changing fields as one table, written by season."""
    paths = ingest_college_records(Tables(spark, data_dir).college_records, scratch_path(spark, "college-records"))
    return spark.read.parquet(paths["records"]).select("file_name", "line_no", *FIELDS)


def college_wide(spark, data_dir):
    return college.college_wide(Tables(spark, data_dir).college_stats)


def college_prior_seasons(spark, data_dir):
    t = Tables(spark, data_dir)
    return college.college_prior_seasons(t.players, college.college_wide(t.college_stats))


# ---- delivered probabilities and serving ---------------------------------------------------

def prob_ensemble(spark, data_dir):
    return predictions(spark, data_dir)


def probability_sum_check(spark, data_dir):
    return probs.probability_sum_check(Tables(spark, data_dir).draft_probs)


def top_model_disagreements(spark, data_dir):
    return probs.top_model_disagreements(Tables(spark, data_dir).draft_probs)


def serving_views_load(spark, data_dir):
    location = scratch_path(spark, "served")
    return serving.load_serving_tables(spark, predictions(spark, data_dir), history(spark, data_dir),
                                       location)


def top_over(spark, data_dir, year: int = 2020, k: int = 10, position: str | None = None, direction: str = "over"):
    """The year's best against expectation; the scored year is answered from the predictions."""
    if year == serving.SCORED_YEAR:
        return predicted_top(spark, data_dir, direction, k, position)
    question = serving.top_over if direction == "over" else serving.top_under
    return question(serving.v_history(history(spark, data_dir, F.col("year") == year)), year, k, position)


def top_under(spark, data_dir, year: int = 2020, k: int = 10, position: str | None = None):
    return top_over(spark, data_dir, year, k, position, "under")


def predicted_top(spark, data_dir, direction: str = "over", k: int = 10, position: str | None = None,
                  adp_below: float | None = None):
    vp = serving.v_predictions(predictions(spark, data_dir))
    return serving.predicted_top(vp, direction, k, position, adp_below)


SAMPLE_YEAR = 2020


def _sample_name(vh: DataFrame) -> str:
    """A player name that exists in the history view: the earliest pick of the sample year."""
    first = (vh.where(F.col("year") == SAMPLE_YEAR).orderBy("avg_adp", "player")
             .select("player").limit(1).collect())
    return first[0][0] if first else ""


def player_lookup(spark, data_dir, name: str | None = None, year: int = 2020):
    years = [year] if name is not None else [year, SAMPLE_YEAR]
    vh = serving.v_history(history(spark, data_dir, F.col("year").isin(years)))
    vp = serving.v_predictions(predictions(spark, data_dir))
    return serving.player_lookup(vp, vh, name if name is not None else _sample_name(vh), year)


def adp_history(spark, data_dir, name: str | None = None, first_year: int = 2015,
                last_year: int = 2025):
    points = expected.draft_points(linked(spark, data_dir))
    if name is None:
        name = _sample_name(serving.v_history(history_rows(points, F.col("year") == SAMPLE_YEAR)))
    vh = serving.v_history(history_rows(points, F.col("player_fixed").contains(name)))
    vp = serving.v_predictions(predictions(spark, data_dir))
    return serving.adp_history(serving.v_adp(vp, vh), name, first_year, last_year)


def adp_series_feed(spark, data_dir, name: str | None = None, first_year: int = 2015,
                    last_year: int = 2025):
    return serving.adp_series_feed(adp_history(spark, data_dir, name, first_year, last_year))


def chart_scatter_feed(spark, data_dir, year: int = 2020, position: str | None = None):
    return serving.chart_scatter_feed(serving.v_history(history(spark, data_dir, F.col("year") == year)), year, position)


def chart_bars_feed(spark, data_dir):
    return serving.chart_bars_feed(serving.v_predictions(predictions(spark, data_dir)))


def answer_payload(spark, data_dir):
    answer = top_over(spark, data_dir, year=2020, k=25)
    return serving.answer_payload(answer, [F.col("rank")])


# ---- streams --------------------------------------------------------------------------------

def as_stream_source(path: str) -> str:
    """A single delivered file as a stream source: a one-file glob (folders pass unchanged)."""
    return path if path.endswith("/") or "*" in path else f"{path[:-1]}[{path[-1]}]"


def weekly_stats_stream(spark, data_dir):
    from draftlens.streaming.weekly_store import WeeklyStore
    from draftlens.streaming.weekly_stream import start_weekly_stream
    run = scratch_path(spark, "weekly-stream")
    query = start_weekly_stream(spark, as_stream_source(table_path(data_dir, "weekly_stats")),
                                f"{run}/store", f"{run}/checkpoint")
    query.awaitTermination()
    cur = WeeklyStore(spark, f"{run}/store").current()
    return cur.select("player_id", "season", "week", "season_type", "recent_team", "fantasy_points",
                      "fantasy_points_ppr", "loaded_at", "n_versions")


def team_week_points_stream(spark, data_dir):
    from draftlens.streaming.weekly_stream import read_totals, start_weekly_stream
    run = scratch_path(spark, "team-week-stream")
    query = start_weekly_stream(spark, as_stream_source(table_path(data_dir, "weekly_stats")),
                                f"{run}/store", f"{run}/checkpoint", totals_path=f"{run}/totals")
    query.awaitTermination()
    return read_totals(spark, f"{run}/totals")


def season_pace_stream(spark, data_dir):
    """Points per game of drafted players against expectation, after the whole weekly feed has streamed in."""
    from draftlens.streaming.weekly_stream import drafted_players, read_pace, start_pace_stream
    run = scratch_path(spark, "pace-stream")
    drafted = materialize(drafted_players(expected_table(spark, data_dir), Tables(spark, data_dir).players), "drafted-players")
    start_pace_stream(spark, as_stream_source(table_path(data_dir, "weekly_stats")), drafted,
                      f"{run}/store", f"{run}/checkpoint", f"{run}/pace").awaitTermination()
    return read_pace(spark, f"{run}/pace")


# ---- model tables and models ----------------------------------------------------------------

def _registry(spark: SparkSession, data_dir: str) -> str:
    """Model registry for one data folder below the checkpoint root (reused within a session)."""
    import hashlib
    from draftlens.session import checkpoint_root
    key = [data_dir]
    for name in ("adp_rankings", "season_results", "weekly_stats", "players"):
        status = _file_status(spark, table_path(data_dir, name))
        key.append(f"{name}:{status}")
    digest = hashlib.sha1("|".join(key).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/model-registry-{REGISTRY_FORMAT}-{digest}"


REGISTRY_FORMAT = "v4"


def _file_status(spark: SparkSession, path: str) -> str:
    """Names, lengths and modification times of an input's files (so changed inputs get a new registry)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return "missing"
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}-{f.getLen()}-{f.getModificationTime()}")
    return "|".join(sorted(found))


def _model_inputs(spark, data_dir):
    from draftlens.plans import weekly as wk
    t = Tables(spark, data_dir)
    lines = materialize(season_lines(spark, data_dir), "season-lines")
    season_features = materialize(wk.roster_season_features(lines, t.players), "season-features")
    labelled = materialize(labels.label_threshold(history(spark, data_dir)), "labels")
    return labelled, season_features, lines


def _ensure_models(spark, data_dir, variants: list[str], inputs, label_rule: str = "") -> str:
    """Fit the models that the registry lacks; ``inputs`` are the written tables of ``_model_inputs``."""
    from draftlens.plans import models
    registry = _registry(spark, data_dir)
    missing = [v for v in variants
               if not all(models._exists(spark, f"{models.model_path(registry, p, v + label_rule)}/meta") for p in models.POSITIONS)]
    if missing:
        labelled, season_features, lines = inputs
        models.train_models(labelled, season_features, features.feature_prune(lines),
                            features.imputer_fit(lines), labels.class_weights(labelled), registry, missing, label_rule)
    return registry


def _scored(spark, data_dir, variants: list[str]) -> DataFrame:
    from draftlens.plans import models
    inputs = _model_inputs(spark, data_dir)
    registry = _ensure_models(spark, data_dir, variants, inputs)
    parts = [models.scored_splits(spark, inputs[0], inputs[1], registry, v).withColumn("model", F.lit(v)) for v in variants]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def rf_over_under_model(spark, data_dir):
    return _scored(spark, data_dir, ["rf"]).drop("model")


def gbt_over_under_model(spark, data_dir):
    return _scored(spark, data_dir, ["gbt"]).drop("model")


def model_evaluation(spark, data_dir):
    from draftlens.plans import models
    scored = _scored(spark, data_dir, ["rf", "gbt"])
    materialize(models.top_lists(scored), "model-top-lists")
    return models.evaluation(scored)


def _draft_board(spark, data_dir, year: int) -> DataFrame:
    """The fantasy positions on the board of one year, a row for each player."""
    from draftlens.plans import models
    return (linkage.board_per_key(clean_board(spark, data_dir))
            .where((F.col("year") == year) & F.col("pos_group").isin(*models.POSITIONS))
            .select("player_fixed", "pos_group", F.col("year").alias("merge_year"), F.col("avg_num").alias("avg_adp")))


def draft_year_predictions(spark, data_dir, year: int = 2025):
    """Chances of every player on the year's board by four models, and their averages in percent.

    Forests and boosted trees are each trained on threshold and on percentile
    labels.  Scores by position, reports and top lists are written beside the result.
    """
    from draftlens.plans import models
    _, season_features, lines = inputs = _model_inputs(spark, data_dir)
    by_percentile = labels.label_train_percentile(inputs[0].withColumnRenamed("d", labels.GAP)).withColumn("split", labels.split_of(F.col("merge_year")))
    label_sets = {"classification": ("", inputs), "percentile": ("-percentile", (materialize(by_percentile.where("label is not null"), "labels"), season_features, lines))}
    rows, reports = models.previous_season_features(_draft_board(spark, data_dir, year), season_features), []
    for name, (rule, labelled) in label_sets.items():
        registry = _ensure_models(spark, data_dir, ["gbt", "rf"], labelled, rule)
        for variant in ("gbt", "rf"):
            rows = models.score_rows(spark, rows, registry, variant + rule).withColumnsRenamed(
                {f"prob_{c}": f"{variant}_{name}_prob_{c}" for c in labels.CLASSES})
            scored = models.scored_splits(spark, labelled[0], season_features, registry, variant + rule)
            reports.append(scored.withColumn("model", F.lit(f"{variant}_{name}")))
    return models.publish_predictions(rows, reduce(DataFrame.unionByName, reports), scratch_path(spark, "draft-year-predictions"))


def walk_forward_backtest(spark, data_dir):
    """Each year's players as the models of all earlier years would have judged them; the report by year is written."""
    from draftlens.plans import forecast, models
    labelled, season_features, lines = _model_inputs(spark, data_dir)
    metas = models.feature_lists(features.feature_prune(lines), features.imputer_fit(lines))
    rows = materialize(models.previous_season_features(labelled, season_features), "backtest-rows")
    used = {p: [c for c in meta["features"] if c != "season"] for p, meta in metas.items()}
    scored = forecast.score_forecast(rows, forecast.fit_forecast(rows, used)).where("n_train > 0")
    scored = materialize(scored.select("merge_year", "player_fixed", "pos_group", "n_train", "label", *[f"prob_{c}" for c in labels.CLASSES], "predicted"), "backtest")
    materialize(forecast.yearly_report(scored), "backtest-report")
    return scored


def rookie_predictions(spark, data_dir, last_training_year: int = 2020):
    """Chances of players in their first season, from college seasons and draft places; models and a report by year are written."""
    from draftlens.plans import forecast, model_tables, models
    t = Tables(spark, data_dir)
    board_rows = expected.lowess_where_played(expected.draft_points(linked(spark, data_dir)))
    rows = materialize(model_tables.rookie_board_rows(board_rows, t.players, college.college_wide(t.college_stats)), "rookie-rows")
    rows = rows.where(F.col("merge_year") >= labels.SPLITS[0][1])
    used = ["avg_num", "draft_number", *[c for c in rows.columns if "_cyr" in c]]
    fitted = forecast.fit_forecast(rows, {p: used for p in models.POSITIONS}, last_training_year)
    forecast.save_forecast(fitted, scratch_path(spark, "rookie-models"), spark)
    scored = forecast.score_forecast(rows.where(F.col("merge_year") > last_training_year), fitted)
    scored = materialize(scored.select("merge_year", "gsis_id", "player_fixed", "pos_group", F.col("avg_num").alias("avg_adp"), "label",
                                       *[f"prob_{c}" for c in labels.CLASSES], "predicted"), "rookie-predictions")
    materialize(forecast.yearly_report(scored), "rookie-report")
    return scored


def draft_year_scoring(spark, data_dir, year: int = 2025):
    from draftlens.plans import models
    board_rows = _draft_board(spark, data_dir, year)
    inputs = _model_inputs(spark, data_dir)
    rows = models.previous_season_features(board_rows, inputs[1])
    registry = _ensure_models(spark, data_dir, ["rf", "gbt"], inputs)
    parts = [models.score_rows(spark, rows, registry, v).withColumn("model", F.lit(v)) for v in ("rf", "gbt")]
    out = parts[0].unionByName(parts[1])
    return out.select("player_fixed", "pos_group", F.col("merge_year").cast("int"), "avg_adp", "model",
                      "prob_over", "prob_neutral", "prob_under")


def veteran_model_table(spark, data_dir):
    from draftlens.plans import model_tables
    from draftlens.plans import weekly as wk
    t = Tables(spark, data_dir)
    lines = season_lines(spark, data_dir)
    hist = history(spark, data_dir)
    labelled = labels.label_threshold(hist).join(
        hist.select("merge_year", "player_fixed", "pos_group", "avg_adp", "ppg_fantasy_ppr"),
        ["merge_year", "player_fixed", "pos_group"])
    return model_tables.veteran_model_table(labelled, wk.roster_season_features(lines, t.players),
                                            t.tracking_stats, snaps.snap_share_season(t.snap_counts))


def rookie_model_table(spark, data_dir):
    from draftlens.plans import model_tables
    from draftlens.plans import weekly as wk
    t = Tables(spark, data_dir)
    features_ = wk.roster_season_features(season_lines(spark, data_dir), t.players)
    return model_tables.rookie_model_table(features_, t.players, college.college_wide(t.college_stats))


def draft_value_batch(spark, data_dir):
    """The whole batch, raw inputs to served tables; returns what was written (table, rows, path)."""
    from draftlens.plans.batch import run_batch
    return run_batch(spark, data_dir, scratch_path(spark, "draft-value-batch"))

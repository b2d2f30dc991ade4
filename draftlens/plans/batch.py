"""The end-to-end batch: raw inputs to the served tables.

Stages materialise where their output is reused (cleaned boards and
sheets, the link, the expected-points table, the model tables) and every
later stage reads the written table, so a lost executor only repeats the
current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.plans import (board, college, depth, expected, features, labels, linkage, model_tables,
                             models, plays, probs, reconcile, results, roster, serving, snaps, weekly)
from draftlens.sources.board_lines import ingest_board_files
from draftlens.sources.college_records import ingest_college_records
from draftlens.sources.season_sheets import ingest_season_sheets
from draftlens.sources.tables import Tables
from draftlens.sources.writers import write_parquet


def run_batch(spark: SparkSession, data_dir: str, out_dir: str, registry: str | None = None) -> DataFrame:
    """Run every stage into ``out_dir``; models go to ``registry`` (default ``out_dir/models``).

    Fitting skips any position whose model for this registry is already
    complete, so a registry keyed by the inputs makes reruns on unchanged
    inputs reuse their models.
    """
    t = Tables(spark, data_dir)
    written = []

    def save(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        path = write_parquet(df, f"{out_dir}/{name}", partition_by=partition_by)
        back = spark.read.parquet(path)
        written.append((name, path))
        return back

    ingest_board_files(t.adp_lines, f"{out_dir}/board_files")
    written.append(("board_files", f"{out_dir}/board_files/board"))
    written.extend(ingest_season_sheets(t.season_sheets, f"{out_dir}/season_sheets").items())
    written.extend(ingest_college_records(t.college_records, f"{out_dir}/college_records").items())
    save("play_value_season", plays.play_value_season(t.plays), ["season"])
    board_clean = save("board_clean", board.adp_clean_rank(t.adp_rankings), ["year"])
    save("board_master", board_clean)
    save("board_profile", board.board_profile(board_clean))
    results_clean = save("results_clean", results.results_clean_rank(t.season_results), ["year"])
    link = save("board_results_link", linkage.adp_results_link(board_clean, results_clean))
    exp = save("expected_points", expected.expected_points(link))
    hist = save("history", expected.history_table(exp))

    save("roster", roster.roster_ingest(t.players))
    for kind, df in roster.tracking_by_kind(t.tracking_stats).items():
        save(f"tracking_{kind}", df)
    save("weekly_quarantine", weekly.validate_rows(t.weekly_stats)[1])
    state = save("weekly_current", weekly.current_state(t.weekly_stats), ["season"])  # of all rows, as every job reads it
    lines = save("season_lines", weekly.season_rollup(state), ["season"])
    merged = weekly.roster_season_merge(lines, t.players)
    save("season_totals_reconciled", reconcile.season_totals_reconcile(t.season_results, merged))
    season_features = save("season_features", weekly.roster_season_features(lines, t.players))
    for name, fn in (("passing_master", roster.passing_master), ("rushing_master", roster.rushing_master),
                     ("receiving_master", roster.receiving_master)):
        save(name, fn(merged, t.tracking_stats))
    share = save("snap_share", snaps.snap_share_season(t.snap_counts))
    weekly_depth = spark.read.parquet(depth.write_depth_weekly(depth.depth_chart_weekly(t.depth_charts),
                                                               f"{out_dir}/depth_weekly"))
    written.append(("depth_weekly", f"{out_dir}/depth_weekly"))
    save("depth_stability", depth.depth_chart_stability(weekly_depth))
    records = save("college_by_season", college.college_ingest(t.college_stats), ["season"])
    save("college_master", records)
    wide = save("college_wide", college.college_wide(t.college_stats))

    labelled = save("labels", labels.label_threshold(hist))
    vet = labelled.join(hist.select("merge_year", "player_fixed", "pos_group", "avg_adp", "ppg_fantasy_ppr"),
                        ["merge_year", "player_fixed", "pos_group"])
    save("veteran_model_table", model_tables.veteran_model_table(vet, season_features, t.tracking_stats, share),
         ["pos_group"])
    save("rookie_model_table", model_tables.rookie_model_table(season_features, t.players, wide))

    prune = save("feature_prune", features.feature_prune(lines))
    medians = save("imputer_fit", features.imputer_fit(lines))
    weights = save("class_weights", labels.class_weights(labelled))
    registry = registry or f"{out_dir}/models"
    models.train_models(labelled, season_features, prune, medians, weights, registry, ["rf", "gbt"])
    scored_all = [models.scored_splits(spark, labelled, season_features, registry, v,
                                       ("train", "val", "test")).withColumn("model", F.lit(v))
                  for v in ("rf", "gbt")]
    scored_all = save("model_scores", scored_all[0].unionByName(scored_all[1]))
    save("model_reports", models.split_reports(scored_all))
    save("model_top_lists", models.top_lists(scored_all))
    board_rows = (linkage.board_per_key(board_clean)
                  .where((F.col("year") == 2025) & F.col("pos_group").isin(*models.POSITIONS))
                  .select("player_fixed", "pos_group", F.col("year").alias("merge_year"),
                          F.col("avg_num").alias("avg_adp")))
    rows = models.previous_season_features(board_rows, season_features)
    scored = [models.score_rows(spark, rows, registry, v).withColumn("model", F.lit(v)) for v in ("rf", "gbt")]
    save("draft_year_scores", scored[0].unionByName(scored[1]))

    predictions = save("predictions_input", probs.prob_ensemble(t.draft_probs))
    serving.load_serving_tables(spark, predictions, hist, f"{out_dir}/served")
    written.append(("v_adp", "view"))
    return spark.createDataFrame(written, "table string, path string")

"""Delivered model probabilities: validation, ensemble, disagreement.

The boosted models' columns are numbered by class (0 = under, 1 = neutral,
2 = over); the forests' columns are named.  The mapping is data, kept here
in one place, and every output column name comes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions import mean_of, round_half_up
from draftlens.operators.selection import best_row, top_k

# model -> {class: column}
MODEL_COLUMNS = {
    "xgb_classification": {"under": "xgb_classification_prob_0",
                           "neutral": "xgb_classification_prob_1",
                           "over": "xgb_classification_prob_2"},
    "xgb_percentile": {"under": "xgb_percentile_prob_0", "neutral": "xgb_percentile_prob_1",
                       "over": "xgb_percentile_prob_2"},
    "rf_classification": {"neutral": "rf_classification_prob_neutral",
                          "over": "rf_classification_prob_over",
                          "under": "rf_classification_prob_under"},
    "rf_percentile": {"neutral": "rf_percentile_prob_neutral", "over": "rf_percentile_prob_over",
                      "under": "rf_percentile_prob_under"},
}
PROB_COLUMNS = [f"xgb_classification_prob_{i}" for i in range(3)] + \
    [f"xgb_percentile_prob_{i}" for i in range(3)] + \
    [f"rf_classification_prob_{c}" for c in ("neutral", "over", "under")] + \
    [f"rf_percentile_prob_{c}" for c in ("neutral", "over", "under")]
CLASSES = ["over", "under", "neutral"]


def distinct_players(probs: DataFrame) -> DataFrame:
    """One row per (player_fixed, position): smallest avg_adp, then team, then probabilities."""
    spec = [("avg_adp", "asc"), ("team_name", "asc")] + [(c, "asc") for c in PROB_COLUMNS]
    return best_row(probs, ["player_fixed", "position"], spec)


def prob_ensemble(probs: DataFrame) -> DataFrame:
    """Mean of the four models' probabilities per class, in percent, 2 decimals (half-up)."""
    df = distinct_players(probs)
    avgs = [round_half_up(mean_of([F.col(m[c]) for m in MODEL_COLUMNS.values()]) * 100, 2)
            .alias(f"average_probability_{c}") for c in CLASSES]
    return df.select("player_fixed", "position", "team_name",
                     F.col("merge_year").cast("int").alias("merge_year"), "avg_adp", *avgs)


def probability_sum_check(probs: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row per (input row, model) whose three probabilities are missing or do not sum to 1."""
    checks = []
    for model, cols in MODEL_COLUMNS.items():
        parts = [F.col(c) for c in cols.values()]
        total = parts[0] + parts[1] + parts[2]
        reason = (F.when(total.isNull(), F.lit("null"))
                  .when(F.abs(total - 1.0) > tolerance, F.lit("sum")))
        checks.append(F.struct(F.lit(model).alias("model"), total.alias("prob_sum"),
                               reason.alias("reason")))
    rows = probs.select("player_fixed", "position", F.explode(F.array(*checks)).alias("_c"))
    return rows.select("player_fixed", "position", "_c.*").where(F.col("reason").isNotNull())


def top_model_disagreements(probs: DataFrame, k: int = 25) -> DataFrame:
    """Rows with the widest spread of the four over-probabilities (at least two present)."""
    df = distinct_players(probs)
    overs = [F.col(m["over"]) for m in MODEL_COLUMNS.values()]
    present = sum((c.isNotNull().cast("int") for c in overs), F.lit(0))
    spread = F.when(present >= 2, F.greatest(*overs) - F.least(*overs))
    df = df.withColumn("spread", spread).where(F.col("spread").isNotNull())
    top = top_k(df, [F.col("spread").desc(), F.col("player_fixed"), F.col("position")], k)
    return top.select("rank", "player_fixed", "position", "avg_adp", "spread")

WITH
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_fixed, position ORDER BY
      avg_adp NULLS LAST, team_name NULLS LAST,
      xgb_classification_prob_0 NULLS LAST, xgb_classification_prob_1 NULLS LAST, xgb_classification_prob_2 NULLS LAST,
      xgb_percentile_prob_0 NULLS LAST, xgb_percentile_prob_1 NULLS LAST, xgb_percentile_prob_2 NULLS LAST,
      rf_classification_prob_neutral NULLS LAST, rf_classification_prob_over NULLS LAST,
      rf_classification_prob_under NULLS LAST, rf_percentile_prob_neutral NULLS LAST,
      rf_percentile_prob_over NULLS LAST, rf_percentile_prob_under NULLS LAST) AS rn
    FROM draft_probs) WHERE rn = 1
),
ensemble AS (
  SELECT player_fixed, position, team_name, merge_year::INTEGER AS merge_year, avg_adp,
    round(100 * (coalesce(xgb_classification_prob_2, 0) + coalesce(xgb_percentile_prob_2, 0)
                 + coalesce(rf_classification_prob_over, 0) + coalesce(rf_percentile_prob_over, 0))
          / nullif((xgb_classification_prob_2 IS NOT NULL)::INT + (xgb_percentile_prob_2 IS NOT NULL)::INT
                   + (rf_classification_prob_over IS NOT NULL)::INT + (rf_percentile_prob_over IS NOT NULL)::INT, 0), 2)
      AS average_probability_over,
    round(100 * (coalesce(xgb_classification_prob_0, 0) + coalesce(xgb_percentile_prob_0, 0)
                 + coalesce(rf_classification_prob_under, 0) + coalesce(rf_percentile_prob_under, 0))
          / nullif((xgb_classification_prob_0 IS NOT NULL)::INT + (xgb_percentile_prob_0 IS NOT NULL)::INT
                   + (rf_classification_prob_under IS NOT NULL)::INT + (rf_percentile_prob_under IS NOT NULL)::INT, 0), 2)
      AS average_probability_under,
    round(100 * (coalesce(xgb_classification_prob_1, 0) + coalesce(xgb_percentile_prob_1, 0)
                 + coalesce(rf_classification_prob_neutral, 0) + coalesce(rf_percentile_prob_neutral, 0))
          / nullif((xgb_classification_prob_1 IS NOT NULL)::INT + (xgb_percentile_prob_1 IS NOT NULL)::INT
                   + (rf_classification_prob_neutral IS NOT NULL)::INT + (rf_percentile_prob_neutral IS NOT NULL)::INT, 0), 2)
      AS average_probability_neutral
  FROM kept
)
SELECT rank::INTEGER AS rank, player_fixed, position, avg_adp, spread FROM (
  SELECT *, row_number() OVER (ORDER BY spread DESC, player_fixed, position) AS rank FROM (
    SELECT player_fixed, position, avg_adp,
      CASE WHEN (xgb_classification_prob_2 IS NOT NULL)::INT + (xgb_percentile_prob_2 IS NOT NULL)::INT
              + (rf_classification_prob_over IS NOT NULL)::INT + (rf_percentile_prob_over IS NOT NULL)::INT >= 2
           THEN greatest(xgb_classification_prob_2, xgb_percentile_prob_2, rf_classification_prob_over, rf_percentile_prob_over)
              - least(xgb_classification_prob_2, xgb_percentile_prob_2, rf_classification_prob_over, rf_percentile_prob_over)
      END AS spread
    FROM kept) WHERE spread IS NOT NULL) WHERE rank <= 25

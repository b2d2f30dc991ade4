WITH m AS (
  SELECT player_fixed, position, 'xgb_classification' AS model,
         xgb_classification_prob_0 + xgb_classification_prob_1 + xgb_classification_prob_2 AS prob_sum FROM draft_probs
  UNION ALL
  SELECT player_fixed, position, 'xgb_percentile',
         xgb_percentile_prob_0 + xgb_percentile_prob_1 + xgb_percentile_prob_2 FROM draft_probs
  UNION ALL
  SELECT player_fixed, position, 'rf_classification',
         rf_classification_prob_neutral + rf_classification_prob_over + rf_classification_prob_under FROM draft_probs
  UNION ALL
  SELECT player_fixed, position, 'rf_percentile',
         rf_percentile_prob_neutral + rf_percentile_prob_over + rf_percentile_prob_under FROM draft_probs
)
SELECT player_fixed, position, model, prob_sum,
       CASE WHEN prob_sum IS NULL THEN 'null' ELSE 'sum' END AS reason
FROM m WHERE prob_sum IS NULL OR abs(prob_sum - 1) > 0.01

WITH
distinct_rows AS (SELECT DISTINCT * FROM weekly_stats),
versioned AS (
  SELECT *, count(*) OVER (PARTITION BY player_id, season, week, season_type) AS n_versions,
         row_number() OVER (PARTITION BY player_id, season, week, season_type
             ORDER BY loaded_at DESC NULLS LAST, fantasy_points_ppr DESC NULLS LAST,
                      fantasy_points DESC NULLS LAST,
                      (player_display_name IS NULL)::INT + (position IS NULL)::INT + (recent_team IS NULL)::INT + (completions IS NULL)::INT + (attempts IS NULL)::INT + (passing_yards IS NULL)::INT + (passing_tds IS NULL)::INT + (interceptions IS NULL)::INT + (carries IS NULL)::INT + (rushing_yards IS NULL)::INT + (rushing_tds IS NULL)::INT + (receptions IS NULL)::INT + (targets IS NULL)::INT + (receiving_yards IS NULL)::INT + (receiving_tds IS NULL)::INT + (fumbles_lost IS NULL)::INT + (fantasy_points IS NULL)::INT + (fantasy_points_ppr IS NULL)::INT + (loaded_at IS NULL)::INT,
                      player_display_name ASC NULLS FIRST, position ASC NULLS FIRST, recent_team ASC NULLS FIRST, completions ASC NULLS FIRST, attempts ASC NULLS FIRST, passing_yards ASC NULLS FIRST, passing_tds ASC NULLS FIRST, interceptions ASC NULLS FIRST, carries ASC NULLS FIRST, rushing_yards ASC NULLS FIRST, rushing_tds ASC NULLS FIRST, receptions ASC NULLS FIRST, targets ASC NULLS FIRST, receiving_yards ASC NULLS FIRST, receiving_tds ASC NULLS FIRST, fumbles_lost ASC NULLS FIRST, fantasy_points ASC NULLS FIRST, fantasy_points_ppr ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS rn
  FROM distinct_rows
),
current_state AS (SELECT * EXCLUDE (rn) FROM versioned WHERE rn = 1)
SELECT recent_team, season, week, season_type, count(*) AS n_players, sum(fantasy_points_ppr) AS points_ppr,
       sum(fantasy_points) AS points_std
FROM current_state GROUP BY ALL

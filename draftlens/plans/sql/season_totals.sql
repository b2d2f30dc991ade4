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
current_state AS (SELECT * EXCLUDE (rn) FROM versioned WHERE rn = 1),
reg AS (SELECT * FROM current_state WHERE season_type = 'REG'),
rollup AS (
  SELECT player_id, season,
         arg_max(player_display_name, week) AS display_name, arg_max(position, week) AS position,
         arg_max(recent_team, week) AS recent_team,
         count(*) AS games,
         sum(completions)::BIGINT AS completions, sum(attempts)::BIGINT AS attempts,
         sum(passing_yards)::DOUBLE AS passing_yards, sum(passing_tds)::BIGINT AS passing_tds,
         sum(interceptions)::BIGINT AS interceptions, sum(carries)::BIGINT AS carries,
         sum(rushing_yards)::DOUBLE AS rushing_yards, sum(rushing_tds)::BIGINT AS rushing_tds,
         sum(receptions)::BIGINT AS receptions, sum(targets)::BIGINT AS targets,
         sum(receiving_yards)::DOUBLE AS receiving_yards, sum(receiving_tds)::BIGINT AS receiving_tds,
         sum(fumbles_lost)::BIGINT AS fumbles_lost, sum(fantasy_points)::DOUBLE AS fantasy_points,
         sum(fantasy_points_ppr)::DOUBLE AS fantasy_points_ppr
  FROM reg GROUP BY player_id, season
),
merged AS (
  SELECT r.player_id, r.season, p.display_name, p.position_group, p.rookie_season, p.college_name,
         p.draft_number, CASE WHEN p.rookie_season = r.season THEN 1 ELSE 0 END AS rookie,
         r.games, r.passing_yards, r.rushing_yards, r.receiving_yards, r.fantasy_points_ppr
  FROM rollup r JOIN players p ON r.player_id = p.gsis_id
),
sheet AS (
  SELECT year AS season, lower(replace(replace(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(player, ''), '[*+]', ' ', 'g'), '\([^)]*\)', ' ', 'g'), '\s+', ' ', 'g')), '.', ''), '''', '')) AS player_clean,
         count(*) AS n, sum(games_g)::BIGINT AS games, sum(fantasy_ppr) AS ppr
  FROM (SELECT DISTINCT * FROM season_results) GROUP BY 1, 2
),
feed AS (
  SELECT season, lower(replace(replace(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(display_name, ''), '[*+]', ' ', 'g'), '\([^)]*\)', ' ', 'g'), '\s+', ' ', 'g')), '.', ''), '''', '')) AS player_clean,
         count(*) AS n, sum(games)::BIGINT AS games, sum(fantasy_points_ppr) AS ppr
  FROM merged GROUP BY 1, 2
)
SELECT coalesce(s.season, f.season) AS season, coalesce(s.player_clean, f.player_clean) AS player_clean,
       CASE WHEN f.n IS NULL THEN 'sheet only' WHEN s.n IS NULL THEN 'stats only' ELSE 'both' END AS status,
       coalesce(s.n, 0) AS n_sheet, coalesce(f.n, 0) AS n_stats, s.games AS games_sheet, f.games AS games_stats,
       s.ppr AS ppr_sheet, f.ppr AS ppr_stats, round(f.ppr - s.ppr, 2) AS ppr_diff
FROM sheet s FULL JOIN feed f ON s.season = f.season AND s.player_clean = f.player_clean

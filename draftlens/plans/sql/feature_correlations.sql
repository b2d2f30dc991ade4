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
cols AS (SELECT * FROM (VALUES
  (1, 'games'), (2, 'completions'), (3, 'attempts'), (4, 'passing_yards'), (5, 'passing_tds'),
  (6, 'interceptions'), (7, 'carries'), (8, 'rushing_yards'), (9, 'rushing_tds'), (10, 'receptions'),
  (11, 'targets'), (12, 'receiving_yards'), (13, 'receiving_tds'), (14, 'fumbles_lost'),
  (15, 'fantasy_points'), (16, 'fantasy_points_ppr')) t(ord, name)),
long AS (
  SELECT * FROM (SELECT player_id, season, position, games::DOUBLE AS games, completions::DOUBLE AS completions,
        attempts::DOUBLE AS attempts, passing_yards, passing_tds::DOUBLE AS passing_tds,
        interceptions::DOUBLE AS interceptions, carries::DOUBLE AS carries, rushing_yards,
        rushing_tds::DOUBLE AS rushing_tds, receptions::DOUBLE AS receptions, targets::DOUBLE AS targets,
        receiving_yards, receiving_tds::DOUBLE AS receiving_tds, fumbles_lost::DOUBLE AS fumbles_lost,
        fantasy_points, fantasy_points_ppr FROM rollup WHERE position IN ('QB', 'RB', 'WR', 'TE'))
  UNPIVOT INCLUDE NULLS (value FOR stat IN (games, completions, attempts, passing_yards, passing_tds, interceptions, carries, rushing_yards, rushing_tds, receptions, targets, receiving_yards, receiving_tds, fumbles_lost, fantasy_points, fantasy_points_ppr))),
pairs AS (
  SELECT a.position, ca.name AS col_a, cb.name AS col_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.player_id = b.player_id AND a.season = b.season
  JOIN cols ca ON ca.name = a.stat JOIN cols cb ON cb.name = b.stat
  WHERE ca.ord < cb.ord AND a.value IS NOT NULL AND b.value IS NOT NULL
),
grid AS (
  SELECT p.position, ca.name AS col_a, cb.name AS col_b FROM (SELECT DISTINCT position FROM long) p, cols ca, cols cb
  WHERE ca.ord < cb.ord
)
SELECT g.position, g.col_a, g.col_b, count(x) AS n_pairs,
       CASE WHEN count(x) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS r
FROM grid g LEFT JOIN pairs p USING (position, col_a, col_b)
GROUP BY g.position, g.col_a, g.col_b

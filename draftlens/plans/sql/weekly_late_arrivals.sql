WITH

d AS (SELECT DISTINCT * FROM weekly_stats),
g AS (SELECT season, week, season_type, min(loaded_at) AS first_load, max(loaded_at) AS last_load
      FROM d GROUP BY ALL),
k AS (SELECT season, week, season_type, player_id, count(*) AS v FROM d GROUP BY ALL)
SELECT g.season, g.week, g.season_type,
  (SELECT count(*) FROM d WHERE d.season = g.season AND d.week = g.week AND d.season_type = g.season_type) AS n_rows,
  (SELECT count(*) FROM k WHERE k.season = g.season AND k.week = g.week AND k.season_type = g.season_type) AS n_keys,
  (SELECT count(*) FROM d WHERE d.season = g.season AND d.week = g.week AND d.season_type = g.season_type
      AND d.loaded_at > g.first_load + INTERVAL 7 DAY) AS n_late,
  (SELECT count(*) FROM k WHERE k.season = g.season AND k.week = g.week AND k.season_type = g.season_type AND v > 1) AS n_restated,
  floor(epoch_us(g.last_load - g.first_load) / 86400000000.0)::BIGINT AS max_delay_days
FROM g

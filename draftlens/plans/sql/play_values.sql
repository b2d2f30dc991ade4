WITH once AS (
  SELECT DISTINCT ON (play_id) * FROM plays
  WHERE season_type = 'REG' AND play_type IN ('run', 'pass')
),
roles AS (
  SELECT season, posteam, 'pass' AS role, passer_player_id AS player_id, epa, air_yards FROM once
  UNION ALL SELECT season, posteam, 'rush', rusher_player_id, epa, air_yards FROM once
  UNION ALL SELECT season, posteam, 'target', receiver_player_id, epa, air_yards FROM once
),
per_player AS (
  SELECT season, posteam, player_id,
         count(*) FILTER (role = 'pass') AS pass_plays, sum(epa) FILTER (role = 'pass') AS passing_epa,
         count(*) FILTER (role = 'rush') AS rush_plays, sum(epa) FILTER (role = 'rush') AS rushing_epa,
         count(*) FILTER (role = 'target') AS targets, sum(epa) FILTER (role = 'target') AS receiving_epa,
         sum(air_yards) FILTER (role = 'target') AS receiving_air_yards
  FROM roles WHERE player_id IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT *, targets / nullif(sum(targets) OVER club, 0) AS target_share,
         receiving_air_yards / nullif(sum(receiving_air_yards) OVER club, 0) AS air_yards_share
  FROM per_player WINDOW club AS (PARTITION BY season, posteam)
)
SELECT *, 1.5 * target_share + 0.7 * air_yards_share AS wopr FROM shares

WITH
wide AS (
  SELECT player_id, player, position, season,
    coalesce(sum(v) FILTER (WHERE category = 'passing' AND stat_type = 'ATT'), 0.0) AS passing_ATT,
    coalesce(sum(v) FILTER (WHERE category = 'passing' AND stat_type = 'COMPLETIONS'), 0.0) AS passing_COMPLETIONS,
    coalesce(sum(v) FILTER (WHERE category = 'passing' AND stat_type = 'INT'), 0.0) AS passing_INT,
    coalesce(sum(v) FILTER (WHERE category = 'passing' AND stat_type = 'PCT'), 0.0) AS passing_PCT,
    coalesce(sum(v) FILTER (WHERE category = 'passing' AND stat_type = 'TD'), 0.0) AS passing_TD,
    coalesce(sum(v) FILTER (WHERE category = 'passing' AND stat_type = 'YDS'), 0.0) AS passing_YDS,
    coalesce(sum(v) FILTER (WHERE category = 'rushing' AND stat_type = 'CAR'), 0.0) AS rushing_CAR,
    coalesce(sum(v) FILTER (WHERE category = 'rushing' AND stat_type = 'LONG'), 0.0) AS rushing_LONG,
    coalesce(sum(v) FILTER (WHERE category = 'rushing' AND stat_type = 'TD'), 0.0) AS rushing_TD,
    coalesce(sum(v) FILTER (WHERE category = 'rushing' AND stat_type = 'YDS'), 0.0) AS rushing_YDS,
    coalesce(sum(v) FILTER (WHERE category = 'rushing' AND stat_type = 'YPC'), 0.0) AS rushing_YPC,
    coalesce(sum(v) FILTER (WHERE category = 'receiving' AND stat_type = 'LONG'), 0.0) AS receiving_LONG,
    coalesce(sum(v) FILTER (WHERE category = 'receiving' AND stat_type = 'REC'), 0.0) AS receiving_REC,
    coalesce(sum(v) FILTER (WHERE category = 'receiving' AND stat_type = 'TD'), 0.0) AS receiving_TD,
    coalesce(sum(v) FILTER (WHERE category = 'receiving' AND stat_type = 'YDS'), 0.0) AS receiving_YDS,
    coalesce(sum(v) FILTER (WHERE category = 'receiving' AND stat_type = 'YPR'), 0.0) AS receiving_YPR,
    coalesce(sum(v) FILTER (WHERE category = 'fumbles' AND stat_type = 'FUM'), 0.0) AS fumbles_FUM,
    coalesce(sum(v) FILTER (WHERE category = 'fumbles' AND stat_type = 'LOST'), 0.0) AS fumbles_LOST
  FROM (SELECT *, coalesce(CASE WHEN isnan(try_cast(stat AS DOUBLE)) THEN NULL ELSE try_cast(stat AS DOUBLE) END, 0.0) AS v
        FROM college_stats
        WHERE category IN ('passing', 'rushing', 'receiving', 'interceptions', 'fumbles')
          AND player_id IS NOT NULL AND player IS NOT NULL AND position IS NOT NULL AND season IS NOT NULL)
  GROUP BY player_id, player, position, season
),
pros AS (
  SELECT gsis_id, rookie_season,
         trim(regexp_replace(regexp_replace(regexp_replace(lower(trim(display_name)), '[^a-z0-9\s]', '', 'g'),
              '\b(jr|sr|ii|iii|iv)\b', '', 'g'), '\s+', ' ', 'g')) AS norm
  FROM players WHERE rookie_season IS NOT NULL
),
col AS (
  SELECT trim(regexp_replace(regexp_replace(regexp_replace(lower(trim(player)), '[^a-z0-9\s]', '', 'g'),
              '\b(jr|sr|ii|iii|iv)\b', '', 'g'), '\s+', ' ', 'g')) AS norm, *
  FROM wide
),
m AS (
  SELECT p.gsis_id, p.rookie_season, c.player_id AS college_player_id, c.position, c.season,
         row_number() OVER (PARTITION BY p.gsis_id ORDER BY c.season DESC, c.player_id, c.position) AS recency,
         c.passing_YDS, c.rushing_YDS, c.receiving_YDS
  FROM pros p JOIN col c ON p.norm = c.norm AND c.season <= p.rookie_season - 1
)
SELECT gsis_id, rookie_season, college_player_id, position, season, recency::INTEGER AS recency,
       passing_YDS, rushing_YDS, receiving_YDS
FROM m WHERE recency <= 4

WITH reg AS (
  SELECT * FROM snap_counts WHERE position IN ('QB', 'RB', 'WR', 'TE') AND game_type = 'REG'
),
players AS (
  SELECT team, season, player, position, coalesce(sum(offense_snaps), 0.0) AS offense_snaps
  FROM reg GROUP BY ALL
),
team AS (
  SELECT season, team, sum(wk) AS team_snaps FROM (
    SELECT season, team, week, max(offense_snaps) AS wk FROM reg GROUP BY ALL) GROUP BY ALL
)
SELECT p.team, p.season, p.player, p.position, p.offense_snaps, t.team_snaps,
       CASE WHEN t.team_snaps IS NULL OR t.team_snaps = 0 THEN NULL ELSE p.offense_snaps / t.team_snaps END
         AS offense_snap_percentage
FROM players p LEFT JOIN team t ON p.season = t.season AND p.team = t.team

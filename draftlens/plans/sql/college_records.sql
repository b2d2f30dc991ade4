SELECT season, player_id, player, team, conference, position, category, stat_type,
       CASE WHEN isnan(try_cast(stat AS DOUBLE)) THEN NULL ELSE try_cast(stat AS DOUBLE) END AS stat_num
FROM college_stats WHERE position IN ('QB', 'RB', 'WR', 'TE')

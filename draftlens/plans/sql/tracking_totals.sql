SELECT season, stat_kind, player_display_name, player_gsis_id, player_position, team_abbr,
       avg_time_to_throw, aggressiveness, completion_percentage_above_expectation, efficiency,
       rush_yards_over_expected_per_att, avg_separation, avg_cushion, catch_percentage
FROM tracking_stats WHERE season_type = 'REG' AND week = 0

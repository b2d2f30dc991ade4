SELECT * FROM players WHERE last_season BETWEEN 2014 AND 2025 AND position_group IN ('QB', 'RB', 'WR', 'TE')

WITH
board AS (
  SELECT year, rank, player AS player_fixed,
         lower(replace(replace(trim(regexp_replace(regexp_replace(regexp_replace(
           coalesce(player, ''), '[*+]', ' ', 'g'), '\([^)]*\)', ' ', 'g'), '\s+', ' ', 'g')),
           '.', ''), '''', '')) AS player_clean,
         pos,
         nullif(regexp_extract(pos, '([A-Za-z]+)', 1), '') AS pos_group,
         CASE WHEN isnan(try_cast(avg AS DOUBLE)) THEN NULL ELSE try_cast(avg AS DOUBLE) END AS avg_num
  FROM adp_rankings
  WHERE coalesce(regexp_matches(player, '^[A-Za-z.''-]+\s+[A-Za-z.''-]+'), false)
),
board_ranked AS (
  SELECT *,
         CASE WHEN avg_num IS NOT NULL THEN dense_rank() OVER (PARTITION BY year, avg_num IS NULL ORDER BY avg_num) END AS adp_rank,
         CASE WHEN avg_num IS NOT NULL THEN dense_rank() OVER (PARTITION BY year, pos_group, avg_num IS NULL ORDER BY avg_num) END AS adp_rank_pos
  FROM board
),
board_max AS (
  SELECT *, max(adp_rank) OVER (PARTITION BY year) AS n_all,
            max(adp_rank_pos) OVER (PARTITION BY year, pos_group) AS n_grp
  FROM board_ranked
),
board_clean AS (
  SELECT year, rank, player_fixed, player_clean, pos, pos_group, avg_num,
         adp_rank,
         CASE WHEN coalesce(n_all, 0) <= 1 THEN 0.0 WHEN adp_rank IS NULL THEN NULL
              ELSE least(greatest(1 - (adp_rank - 1)::DOUBLE / (n_all - 1), 0.0), 1.0) END AS adp_percentile,
         adp_rank_pos,
         CASE WHEN coalesce(n_grp, 0) <= 1 THEN 0.0 WHEN adp_rank_pos IS NULL THEN NULL
              ELSE least(greatest(1 - (adp_rank_pos - 1)::DOUBLE / (n_grp - 1), 0.0), 1.0) END AS adp_percentile_pos
  FROM board_max
)
SELECT year, player_clean, count(*) AS n_rows, count(DISTINCT player_fixed) AS n_names,
       min(avg_num) AS min_avg, max(avg_num) AS max_avg
FROM board_clean GROUP BY year, player_clean HAVING count(*) > 1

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
),
res AS (
  SELECT year,
         trim(regexp_replace(regexp_replace(regexp_replace(
           coalesce(player, ''), '[*+]', ' ', 'g'), '\([^)]*\)', ' ', 'g'), '\s+', ' ', 'g')) AS player_fixed,
         fant_pos AS pos,
         upper(nullif(regexp_extract(fant_pos, '([A-Za-z]+)', 1), '')) AS pos_group,
         upper(trim(tm)) AS team, games_g, fantasy_ppr
  FROM season_results
),
res_ranked AS (
  SELECT *, lower(replace(replace(player_fixed, '.', ''), '''', '')) AS player_clean,
         CASE WHEN fantasy_ppr IS NOT NULL THEN rank() OVER (PARTITION BY year, fantasy_ppr IS NULL ORDER BY fantasy_ppr DESC) END AS ppr_rank_year
  FROM res
),
res_grp AS (
  SELECT *,
         max(ppr_rank_year) OVER (PARTITION BY year) AS n_all,
         max(ppr_rank_year) OVER (PARTITION BY year, pos_group) AS m_grp,
         CASE WHEN ppr_rank_year IS NOT NULL THEN rank() OVER (PARTITION BY year, pos_group, ppr_rank_year IS NULL ORDER BY ppr_rank_year) END AS p_grp
  FROM res_ranked
),
results_clean AS (
  SELECT year, player_fixed, player_clean, pos, pos_group, team, games_g, fantasy_ppr, ppr_rank_year,
         CASE WHEN ppr_rank_year IS NULL OR n_all IS NULL OR n_all <= 1 THEN NULL
              ELSE least(greatest(1 - (ppr_rank_year - 1)::DOUBLE / (n_all - 1), 0.0), 1.0) END AS ppr_percentile_overall,
         CASE WHEN p_grp IS NULL OR m_grp IS NULL OR m_grp <= 1 THEN NULL
              ELSE least(greatest(1 - (p_grp - 1)::DOUBLE / (m_grp - 1), 0.0), 1.0) END AS ppr_percentile_pos
  FROM res_grp
),
board_key AS (
  SELECT year, player_clean, min(player_fixed) AS player_fixed, min(pos_group) AS pos_group,
         avg(avg_num) AS avg_num, round_even(avg(adp_rank), 0)::BIGINT AS adp_rank,
         avg(adp_percentile) AS adp_percentile, avg(adp_percentile_pos) AS adp_percentile_pos
  FROM board_clean GROUP BY year, player_clean
),
res_key AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year, player_clean
        ORDER BY fantasy_ppr DESC NULLS LAST, ppr_rank_year ASC NULLS LAST, games_g DESC NULLS LAST,
                 pos ASC NULLS LAST, player_fixed, team) AS rn
    FROM results_clean) WHERE rn = 1
),
linked0 AS (
  SELECT a.year, a.player_clean, a.player_fixed, a.pos_group, a.avg_num, a.adp_rank, a.adp_percentile,
         a.adp_percentile_pos, r.pos AS fant_pos, r.games_g, r.fantasy_ppr, r.ppr_rank_year,
         r.ppr_percentile_overall, r.ppr_percentile_pos,
         a.adp_rank - r.ppr_rank_year AS perf_rank_delta,
         r.ppr_percentile_overall - a.adp_percentile AS perf_percentile_overall,
         r.ppr_percentile_pos - a.adp_percentile_pos AS perf_percentile_pos
  FROM board_key a LEFT JOIN res_key r ON a.year = r.year AND a.player_clean = r.player_clean
),
linked AS (
  SELECT *,
         CASE WHEN pos_group IS NULL THEN NULL
              ELSE fantasy_ppr - avg(fantasy_ppr) OVER (PARTITION BY year, pos_group) END AS ppr_vs_pos_year_avg,
         fantasy_ppr - avg(fantasy_ppr) OVER (PARTITION BY year) AS ppr_vs_year_avg
  FROM linked0
),
pp AS (SELECT *, CASE WHEN games_g > 0 THEN fantasy_ppr / games_g END AS ppr_pg FROM linked),
targets AS (SELECT DISTINCT pos_group, year AS t FROM pp WHERE pos_group IS NOT NULL),
train AS (
  SELECT tg.pos_group, tg.t AS year, p.avg_num AS x, p.ppr_pg AS y
  FROM targets tg JOIN pp p ON p.pos_group = tg.pos_group AND p.year < tg.t
  WHERE p.avg_num IS NOT NULL AND p.ppr_pg IS NOT NULL
),
cnt AS (SELECT pos_group, year, count(*) AS n FROM train GROUP BY ALL HAVING count(*) >= 25),
ordered AS (
  SELECT tr.*, c.n, row_number() OVER (PARTITION BY tr.pos_group, tr.year ORDER BY tr.x, tr.y) AS i
  FROM train tr JOIN cnt c ON c.pos_group = tr.pos_group AND c.year = tr.year
),
binned AS (
  SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((i - 1) * least(12, n) + n - 2) // (n - 1)) END AS b
  FROM ordered
),
knots0 AS (SELECT pos_group, year, b, median(x) AS kx, avg(y) AS ky FROM binned GROUP BY ALL),
knots AS (SELECT pos_group, year, kx, avg(ky) AS ky FROM knots0 GROUP BY ALL),
segs AS (
  SELECT *, lead(kx) OVER w AS nx, lead(ky) OVER w AS ny FROM knots
  WINDOW w AS (PARTITION BY pos_group, year ORDER BY kx)
)
SELECT p.year, p.player_clean, p.pos_group, p.avg_num, p.ppr_pg,
       CASE WHEN s.kx IS NULL THEN NULL WHEN p.avg_num = s.kx THEN s.ky
            ELSE s.ky + (p.avg_num - s.kx) * (s.ny - s.ky) / (s.nx - s.kx) END AS expected_ppr_pg_curr_hist
FROM pp p LEFT JOIN segs s
  ON s.pos_group = p.pos_group AND s.year = p.year AND p.avg_num >= s.kx
 AND (p.avg_num < s.nx OR (s.nx IS NULL AND p.avg_num = s.kx))

WITH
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
)
SELECT * FROM results_clean

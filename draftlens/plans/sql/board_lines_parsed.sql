WITH split AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1), lambda f: nullif(replace(f, '"', ''), '')) AS f
  FROM adp_lines
),
hdr AS (
  SELECT file_name, list_transform(f, lambda h: lower(trim(h))) AS h FROM split WHERE line_no = 1
),
d AS (
  SELECT s.*, h.h FROM split s LEFT JOIN hdr h USING (file_name) WHERE s.line_no > 1
),
kept AS (
  SELECT * FROM d WHERE len(f) <= len(h) AND NOT list_bool_and(list_transform(f, lambda x: x IS NULL))
)
SELECT file_name, line_no,
       try_cast(nullif(regexp_extract(file_name, '((19|20)\d{2})', 1), '') AS INTEGER) AS year,
       try_cast(CASE WHEN list_position(h, 'rank') > 0 THEN f[list_position(h, 'rank')] END AS INTEGER) AS rank,
       CASE WHEN list_position(h, 'player') > 0 THEN f[list_position(h, 'player')] END AS player,
       CASE WHEN list_position(h, 'team') > 0 THEN f[list_position(h, 'team')] END AS team,
       CASE WHEN list_position(h, 'bye') > 0 THEN f[list_position(h, 'bye')] END AS bye,
       CASE WHEN list_position(h, 'pos') > 0 THEN f[list_position(h, 'pos')] END AS pos,
       try_cast(CASE WHEN list_position(h, 'espn') > 0 THEN f[list_position(h, 'espn')] END AS DOUBLE) AS espn,
       try_cast(CASE WHEN list_position(h, 'sleeper') > 0 THEN f[list_position(h, 'sleeper')] END AS DOUBLE) AS sleeper,
       try_cast(CASE WHEN list_position(h, 'nfl') > 0 THEN f[list_position(h, 'nfl')] END AS DOUBLE) AS nfl,
       try_cast(CASE WHEN list_position(h, 'rtsports') > 0 THEN f[list_position(h, 'rtsports')] END AS DOUBLE) AS rtsports,
       try_cast(CASE WHEN list_position(h, 'ffc') > 0 THEN f[list_position(h, 'ffc')] END AS DOUBLE) AS ffc,
       try_cast(CASE WHEN list_position(h, 'fantrax') > 0 THEN f[list_position(h, 'fantrax')] END AS DOUBLE) AS fantrax,
       try_cast(CASE WHEN list_position(h, 'cbs') > 0 THEN f[list_position(h, 'cbs')] END AS DOUBLE) AS cbs,
       try_cast(CASE WHEN list_position(h, 'avg') > 0 THEN f[list_position(h, 'avg')] END AS DOUBLE) AS avg
FROM kept

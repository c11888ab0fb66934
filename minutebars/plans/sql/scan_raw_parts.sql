-- Every raw bar with its instrument taken from the part's folder name.
WITH f AS (
  SELECT *, CASE WHEN contains(part_file, '/') THEN regexp_extract(part_file, '^(.*)/[^/]*$', 1) ELSE '' END AS dir
  FROM raw_bars
), g AS (
  SELECT *, regexp_extract(dir, '([^/]*)$', 1) AS folder FROM f
), k AS (
  SELECT *, CASE WHEN contains(folder, '_') THEN regexp_extract(folder, '^(.*)_[^_]*$', 1) ELSE '' END AS symbol,
         CASE WHEN contains(folder, '_')
              THEN upper(regexp_replace(regexp_extract(folder, '_([^_]*)$', 1), '^\s+|\s+$', '', 'g')) ELSE '' END AS ex0
  FROM g
)
SELECT symbol,
       CASE ex0 WHEN 'SSE' THEN 'SH' WHEN 'SHSE' THEN 'SH' WHEN 'SZSE' THEN 'SZ' WHEN 'BSE' THEN 'BJ' ELSE ex0 END AS exchange,
       part_file, row_pos, trade_time,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       vol, amount
FROM k

-- One public row per instrument and minute: the raw row last by part file, then row position.
WITH s AS (
  SELECT regexp_extract(regexp_extract(part_file, '^(.*)/[^/]*$', 1), '([^/]*)$', 1) AS folder, *
  FROM raw_bars
), k AS (
  SELECT regexp_extract(folder, '^(.*)_[^_]*$', 1) AS symbol,
         CASE upper(trim(regexp_extract(folder, '^.*_([^_]*)$', 1)))
              WHEN 'SSE' THEN 'SH' WHEN 'SHSE' THEN 'SH' WHEN 'SZSE' THEN 'SZ' WHEN 'BSE' THEN 'BJ'
              ELSE upper(trim(regexp_extract(folder, '^.*_([^_]*)$', 1))) END AS exchange,
         *
  FROM s
), w AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, exchange, trade_time
                               ORDER BY part_file DESC, row_pos DESC) AS rn
  FROM k
)
SELECT symbol, exchange, trade_time AS "timestamp",
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       vol AS volume, CAST(amount AS DOUBLE) AS turnover
FROM w WHERE rn = 1

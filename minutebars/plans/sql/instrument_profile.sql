-- Input files, kept records, removed duplicates and time bounds per rebuilt instrument.
WITH k AS (
  SELECT regexp_extract(regexp_extract(regexp_extract(part_file, '^(.*)/[^/]*$', 1), '([^/]*)$', 1),
                        '^(.*)_[^_]*$', 1) AS symbol,
         upper(trim(regexp_extract(regexp_extract(regexp_extract(part_file, '^(.*)/[^/]*$', 1), '([^/]*)$', 1),
                                   '^.*_([^_]*)$', 1))) AS ex0,
         part_file, trade_time
  FROM raw_bars
), s AS (
  SELECT symbol, CASE ex0 WHEN 'SSE' THEN 'SH' WHEN 'SHSE' THEN 'SH' WHEN 'SZSE' THEN 'SZ' WHEN 'BSE' THEN 'BJ'
                          ELSE ex0 END AS exchange, part_file, trade_time
  FROM k
)
SELECT symbol, exchange,
       count(DISTINCT part_file) AS input_files,
       count(DISTINCT trade_time) AS records,
       count(*) - count(DISTINCT trade_time) AS duplicate_records_removed,
       min(trade_time) AS first_timestamp,
       max(trade_time) AS last_timestamp
FROM s GROUP BY symbol, exchange

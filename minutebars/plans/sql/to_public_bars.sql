-- Raw bars renamed and cast to the public schema, one row per raw row.
SELECT part_file, row_pos,
       CASE WHEN contains(ts_code, '.') THEN regexp_extract(ts_code, '^(.*)\.[^.]*$', 1) ELSE '' END AS symbol,
       CASE WHEN contains(ts_code, '.') THEN regexp_extract(ts_code, '\.([^.]*)$', 1) ELSE '' END AS exchange,
       trade_time AS "timestamp",
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       vol AS volume, CAST(amount AS DOUBLE) AS turnover
FROM raw_bars

-- Shared inputs of the coverage queries: calendar document 1, instrument-days,
-- listings from the universe file, ranges, the expected grid and missing days.
docs1 AS (
  SELECT body FROM calendar_docs WHERE doc_id = 1 AND json_valid(body)
), nodes AS (
  SELECT t.id, t.parent, t.type, t.value FROM docs1, json_tree(docs1.body) AS t
), items AS (
  SELECT n.parent AS arr,
         CASE WHEN n.type IN ('OBJECT', 'ARRAY') THEN CAST(n.value AS VARCHAR)
              ELSE json_extract_string(n.value, '$') END AS txt
  FROM nodes n JOIN nodes a ON n.parent = a.id AND a.type = 'ARRAY'
), parsed AS (
  SELECT arr,
         CASE WHEN txt IS NULL OR regexp_replace(txt, '^\s+|\s+$', '', 'g') = ''
                   OR lower(regexp_replace(txt, '^\s+|\s+$', '', 'g')) IN ('nan', 'nat', 'none') THEN NULL
              WHEN length(regexp_replace(txt, '[^0-9]', '', 'g')) >= 8
                   THEN CAST(try_strptime(substr(regexp_replace(txt, '[^0-9]', '', 'g'), 1, 8), '%Y%m%d') AS DATE)
         END AS d
  FROM items
), scores AS (
  SELECT arr, count(d) AS score FROM parsed GROUP BY arr HAVING count(d) > 0
), winner AS (
  SELECT arr FROM scores ORDER BY score DESC, arr ASC LIMIT 1
), supplied AS (
  SELECT DISTINCT d AS trade_date FROM parsed WHERE arr IN (SELECT arr FROM winner) AND d IS NOT NULL
), days AS (
  SELECT DISTINCT symbol, exchange, CAST("timestamp" AS DATE) AS trade_date FROM minute_bars
), snap AS (
  SELECT max(trade_date) AS snapshot_end FROM days
), cal AS (
  SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) - 1 AS INTEGER) AS position
  FROM (SELECT trade_date FROM supplied
        UNION SELECT trade_date FROM days WHERE EXISTS (SELECT 1 FROM supplied)) u
  WHERE trade_date <= (SELECT snapshot_end FROM snap)
), ls0 AS (
  SELECT row_no,
         upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS s0,
         upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS c0,
         upper(regexp_replace(ts_code, '^\s+|\s+$', '', 'g')) AS t0,
         upper(regexp_replace(exchange, '^\s+|\s+$', '', 'g')) AS e0,
         list_date, delist_date, list_status
  FROM stock_basic
), ls1 AS (
  SELECT row_no,
         coalesce(nullif(s0, ''), nullif(split_part(c0, '.', 1), ''), nullif(split_part(t0, '.', 1), '')) AS symbol,
         coalesce(
           nullif(CASE e0 WHEN 'SSE' THEN 'SH' WHEN 'SHSE' THEN 'SH' WHEN 'SZSE' THEN 'SZ' WHEN 'BSE' THEN 'BJ' ELSE e0 END, ''),
           CASE WHEN contains(c0, '.') THEN nullif(CASE regexp_extract(c0, '([^.]*)$', 1)
                WHEN 'SSE' THEN 'SH' WHEN 'SHSE' THEN 'SH' WHEN 'SZSE' THEN 'SZ' WHEN 'BSE' THEN 'BJ'
                ELSE regexp_extract(c0, '([^.]*)$', 1) END, '') END,
           CASE WHEN contains(t0, '.') THEN nullif(CASE regexp_extract(t0, '([^.]*)$', 1)
                WHEN 'SSE' THEN 'SH' WHEN 'SHSE' THEN 'SH' WHEN 'SZSE' THEN 'SZ' WHEN 'BSE' THEN 'BJ'
                ELSE regexp_extract(t0, '([^.]*)$', 1) END, '') END
         ) AS exchange,
         list_date, delist_date,
         coalesce(regexp_replace(list_status, '^\s+|\s+$', '', 'g'), '') AS status
  FROM ls0
), ls2 AS (
  SELECT row_no, symbol, exchange, status,
         CASE WHEN list_date IS NULL OR regexp_replace(list_date, '^\s+|\s+$', '', 'g') = ''
                   OR lower(regexp_replace(list_date, '^\s+|\s+$', '', 'g')) IN ('nan', 'nat', 'none') THEN NULL
              WHEN length(regexp_replace(list_date, '[^0-9]', '', 'g')) >= 8
                   THEN CAST(try_strptime(substr(regexp_replace(list_date, '[^0-9]', '', 'g'), 1, 8), '%Y%m%d') AS DATE)
         END AS listing_date,
         CASE WHEN delist_date IS NULL OR regexp_replace(delist_date, '^\s+|\s+$', '', 'g') = ''
                   OR lower(regexp_replace(delist_date, '^\s+|\s+$', '', 'g')) IN ('nan', 'nat', 'none') THEN NULL
              WHEN length(regexp_replace(delist_date, '[^0-9]', '', 'g')) >= 8
                   THEN CAST(try_strptime(substr(regexp_replace(delist_date, '[^0-9]', '', 'g'), 1, 8), '%Y%m%d') AS DATE)
         END AS delisting_date
  FROM ls1 WHERE symbol IS NOT NULL AND exchange IS NOT NULL
), listings AS (
  SELECT symbol, exchange, listing_date, delisting_date, status
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY row_no DESC) AS rn FROM ls2)
  WHERE rn = 1
), bounds AS (
  SELECT symbol, exchange, min(trade_date) AS first_day, max(trade_date) AS last_day FROM days GROUP BY 1, 2
), ranges AS (
  SELECT b.symbol, b.exchange, l.listing_date, l.delisting_date, l.status AS universe_status,
         CASE WHEN l.listing_date IS NOT NULL THEN greatest(DATE '2005-01-01', l.listing_date)
              ELSE b.first_day END AS expected_start_date,
         CASE WHEN l.delisting_date IS NOT NULL THEN least((SELECT snapshot_end FROM snap), l.delisting_date)
              WHEN upper(l.status) = 'D' THEN b.last_day
              ELSE (SELECT snapshot_end FROM snap) END AS expected_end_date
  FROM bounds b LEFT JOIN listings l USING (symbol, exchange)
), expected AS (
  SELECT r.symbol, r.exchange, c.trade_date, c.position
  FROM ranges r JOIN cal c ON c.trade_date BETWEEN r.expected_start_date AND r.expected_end_date
), missing AS (
  SELECT e.* FROM expected e ANTI JOIN days d USING (symbol, exchange, trade_date)
), intervals AS (
  SELECT symbol, exchange, min(trade_date) AS start_date, max(trade_date) AS end_date,
         count(*) AS trading_days_without_bars
  FROM (SELECT *, position - row_number() OVER (PARTITION BY symbol, exchange ORDER BY position) AS grp
        FROM missing)
  GROUP BY symbol, exchange, grp
), profile AS (
  SELECT symbol, exchange, count(*) AS records, min("timestamp") AS first_timestamp,
         max("timestamp") AS last_timestamp
  FROM minute_bars GROUP BY 1, 2
), observed AS (
  SELECT d.symbol, d.exchange, count(*) AS all_days,
         count(*) FILTER (WHERE d.trade_date BETWEEN r.expected_start_date AND r.expected_end_date) AS in_range
  FROM days d JOIN ranges r USING (symbol, exchange) GROUP BY 1, 2
), expected_n AS (
  SELECT symbol, exchange, count(*) AS n FROM expected GROUP BY 1, 2
), report AS (
  SELECT p.symbol, p.exchange, p.records, p.first_timestamp, p.last_timestamp, r.listing_date,
         r.delisting_date, r.universe_status, r.expected_start_date, r.expected_end_date,
         CASE WHEN r.expected_start_date <= r.expected_end_date THEN coalesce(e.n, 0) ELSE 0 END
           AS expected_trading_days,
         CASE WHEN r.expected_start_date <= r.expected_end_date THEN o.in_range ELSE o.all_days END
           AS observed_trading_days
  FROM profile p JOIN ranges r USING (symbol, exchange) JOIN observed o USING (symbol, exchange)
  LEFT JOIN expected_n e USING (symbol, exchange)
), coverage AS (
  SELECT *,
         CASE WHEN expected_start_date <= expected_end_date
              THEN expected_trading_days - observed_trading_days ELSE 0 END AS missing_trading_days
  FROM report
), absent AS (
  SELECT l.symbol, l.exchange, l.listing_date, l.delisting_date, l.status
  FROM listings l ANTI JOIN (SELECT DISTINCT symbol, exchange FROM days) p USING (symbol, exchange)
  WHERE l.listing_date IS NOT NULL AND l.listing_date <= (SELECT snapshot_end FROM snap)
    AND NOT (l.delisting_date IS NOT NULL AND l.delisting_date < DATE '2005-01-01')
)

-- Per published instrument: implausible prices, bad volumes, off-session and repeated minutes.
WITH b AS (
  SELECT symbol, exchange, "timestamp" AS ts, volume,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
         hour("timestamp") * 60 + minute("timestamp") AS m,
         date_trunc('minute', "timestamp") = "timestamp" AS whole
  FROM minute_bars
)
SELECT symbol, exchange,
       count(*) AS rows,
       count(*) FILTER (WHERE o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL) AS null_price,
       count(*) FILTER (WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
                        AND NOT (l > 0 AND l <= o AND o <= h AND l <= c AND c <= h)) AS implausible_ohlc,
       count(*) FILTER (WHERE volume < 0) AS negative_volume,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE NOT (whole AND (m BETWEEN 570 AND 690 OR m BETWEEN 781 AND 900))) AS out_of_session,
       count(*) - count(DISTINCT ts) AS duplicate_minutes
FROM b
GROUP BY symbol, exchange

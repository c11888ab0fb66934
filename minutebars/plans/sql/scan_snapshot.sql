-- The published snapshot with NaN as NULL, duplicates kept.
SELECT symbol, exchange, "timestamp",
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume,
       CASE WHEN isnan(turnover) THEN NULL ELSE turnover END AS turnover
FROM minute_bars

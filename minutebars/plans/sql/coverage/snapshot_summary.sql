SELECT 1 AS dataset_schema_version,
       (SELECT count(*) FROM (SELECT DISTINCT symbol, exchange FROM minute_bars)) AS instruments_with_bars,
       (SELECT count(*) FROM minute_bars) AS records,
       (SELECT min("timestamp") FROM minute_bars) AS first_timestamp,
       (SELECT max("timestamp") FROM minute_bars) AS last_timestamp,
       (SELECT min(trade_date) FROM cal) AS calendar_start,
       (SELECT max(trade_date) FROM cal) AS calendar_end,
       (SELECT count(*) FROM coverage WHERE missing_trading_days > 0) AS instruments_with_missing_trading_days,
       (SELECT coalesce(sum(missing_trading_days), 0) FROM coverage) AS missing_trading_days,
       (SELECT count(*) FROM intervals) AS missing_intervals,
       (SELECT count(*) FROM absent) AS eligible_instruments_without_bars

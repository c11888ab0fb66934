-- The last raw row per code and minute by part file, then row position.
SELECT ts_code, trade_time, part_file, row_pos, asset, name, open, close, high, low, vol, amount, trade_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY ts_code, trade_time ORDER BY part_file DESC, row_pos DESC) AS rn
  FROM raw_bars
) WHERE rn = 1

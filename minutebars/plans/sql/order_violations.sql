-- Rows whose time does not increase over the previous row of the same part file.
SELECT part_file, row_pos, trade_time, prev AS prev_trade_time,
       CASE WHEN trade_time < prev THEN 'decrease' ELSE 'repeat' END AS kind
FROM (
  SELECT part_file, row_pos, trade_time,
         lag(trade_time) OVER (PARTITION BY part_file ORDER BY row_pos) AS prev
  FROM raw_bars
) WHERE prev IS NOT NULL AND trade_time <= prev

-- The first defect and the statistics of the part behind every manifest row.
WITH m AS (
  SELECT *, coalesce(raw_file, asset || '/' ||
           CASE WHEN contains(ts_code, '.') THEN regexp_extract(ts_code, '^(.*)\.[^.]*$', 1) ELSE '' END || '_' ||
           CASE WHEN contains(ts_code, '.') THEN regexp_extract(ts_code, '\.([^.]*)$', 1) ELSE '' END ||
           '/part_' || requested_start || '_' || requested_end || '.parquet') AS part_file
  FROM run_manifest
), ordered AS (
  SELECT part_file, trade_time, vol, row_pos,
         lag(trade_time) OVER (PARTITION BY part_file ORDER BY row_pos) AS prev
  FROM raw_bars
), copies AS (
  SELECT part_file, max(n) AS max_copies FROM (
    SELECT part_file, trade_time, count(*) AS n FROM raw_bars GROUP BY 1, 2) GROUP BY 1
), p AS (
  SELECT part_file, count(*) AS part_rows,
         arg_min(trade_time, row_pos) AS first_trade_time, arg_max(trade_time, row_pos) AS last_trade_time,
         min(vol) AS volume_min, max(vol) AS volume_max,
         bool_or(trade_time < prev) AS unsorted,
         bool_or(vol IS NULL OR vol < 0) AS invalid_volume
  FROM ordered GROUP BY part_file
)
SELECT m.run_id, m.ts_code, m.part_file,
       CASE WHEN coalesce(m.status, '') <> 'complete' THEN 'manifest_status'
            WHEN p.part_rows IS NULL THEN 'missing_file'
            WHEN coalesce(p.unsorted, false) THEN 'unsorted'
            WHEN c.max_copies > 1 THEN 'duplicate'
            WHEN p.invalid_volume THEN 'invalid_volume' END AS error,
       p.part_rows AS rows,
       CASE WHEN p.part_rows IS NOT NULL THEN coalesce(p.part_rows = m.rows, false) END AS rows_match,
       p.first_trade_time, p.last_trade_time, p.volume_min, p.volume_max
FROM m LEFT JOIN p USING (part_file) LEFT JOIN copies c USING (part_file)

-- Whether a rerun may skip each manifest request.
WITH m AS (
  SELECT run_id, ts_code,
         coalesce(raw_file, asset || '/' || regexp_extract(ts_code, '^(.*)\.[^.]*$', 1) || '_' ||
                  regexp_extract(ts_code, '^.*\.([^.]*)$', 1) || '/part_' || requested_start || '_' ||
                  requested_end || '.parquet') AS part_file
  FROM run_manifest
), p AS (SELECT part_file, count(*) AS n FROM raw_bars GROUP BY part_file)
SELECT m.run_id, m.ts_code, m.part_file,
       CASE WHEN p.n IS NOT NULL AND coalesce(r.status, '') = 'complete' AND r.rows = p.n
            THEN 'skipped_complete' ELSE 'pending' END AS action
FROM m LEFT JOIN p USING (part_file) LEFT JOIN part_receipts r ON r.raw_file = m.part_file

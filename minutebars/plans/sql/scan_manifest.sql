-- Manifest rows of each asset's latest run with the receipt of the part they name.
WITH runs AS (
  SELECT asset, run_id, max(completed_at) AS done FROM run_manifest GROUP BY 1, 2
), latest AS (
  SELECT asset, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY done DESC, run_id DESC) AS rn FROM runs)
  WHERE rn = 1
)
SELECT m.run_id, m.ts_code, m.asset, m.status, m.resume_action, m.requested_start, m.requested_end,
       m.rows, m.raw_file, m.error, r.raw_file IS NOT NULL AS has_receipt,
       r.status AS receipt_status, r.rows AS receipt_rows
FROM run_manifest m SEMI JOIN latest l USING (asset, run_id)
LEFT JOIN part_receipts r ON r.raw_file = m.raw_file

-- Selected, completed, skipped and failed instruments per export run.
WITH r AS (
  SELECT run_id,
         max(asset) AS asset,
         count(*) AS selected,
         count(*) FILTER (WHERE coalesce(resume_action = 'skipped_complete', false) = false
                          AND coalesce(status = 'complete', false)) AS completed,
         count(*) FILTER (WHERE resume_action = 'skipped_complete') AS skipped,
         min(requested_start) AS requested_start,
         max(requested_end) AS requested_end
  FROM run_manifest GROUP BY run_id
)
SELECT run_id, asset,
       CASE WHEN selected - completed - skipped = 0 THEN 'complete' ELSE 'complete_with_failures' END AS status,
       selected, selected AS processed, completed, skipped, selected - completed - skipped AS failed,
       requested_start, requested_end
FROM r

-- ETFs by active list or by name, with names overridden, status as of 2024-06-28 and the basis.
WITH f AS (
  SELECT row_no, coalesce(ts_code, '') AS ts_code, coalesce(name, '') AS name,
         coalesce(list_date, '') AS list_date, coalesce(delist_date, '') AS delist_date
  FROM fund_basic
), a AS (
  SELECT ts_code, name AS active_name FROM (
    SELECT coalesce(ts_code, '') AS ts_code, coalesce(name, '') AS name,
           row_number() OVER (PARTITION BY coalesce(ts_code, '') ORDER BY row_no DESC) AS rn
    FROM active_etfs) WHERE rn = 1
), k AS (
  SELECT f.*, a.active_name, a.ts_code IS NOT NULL AS active
  FROM f LEFT JOIN a USING (ts_code)
  WHERE (a.ts_code IS NOT NULL
         OR (contains(upper(f.name), 'ETF') AND NOT contains(upper(f.name), 'ETF联接') AND f.list_date <> ''))
    AND (suffix(f.ts_code, '.SH') OR suffix(f.ts_code, '.SZ'))
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY row_no DESC) AS rn FROM k) WHERE rn = 1
)
SELECT ts_code, split_part(ts_code, '.', 1) AS symbol,
       CASE WHEN coalesce(active_name, '') <> '' THEN active_name ELSE name END AS name,
       list_date, delist_date, regexp_extract(ts_code, '([^.]*)$', 1) AS exchange,
       CASE WHEN list_date <> '' AND list_date > '20240628' THEN 'P'
            WHEN delist_date <> '' AND delist_date <= '20240628' THEN 'D' ELSE 'L' END AS list_status,
       CASE WHEN active THEN 'active_etf_manifest+fund_basic' ELSE 'fund_basic_name_contains_etf' END AS source_basis
FROM w

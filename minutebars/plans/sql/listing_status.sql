-- Listed, delisted or pending status of every fund row as of 2024-06-28 (text comparison).
SELECT row_no, ts_code,
       CASE WHEN coalesce(list_date, '') <> '' AND list_date > '20240628' THEN 'P'
            WHEN coalesce(delist_date, '') <> '' AND delist_date <= '20240628' THEN 'D'
            ELSE 'L' END AS status
FROM fund_basic

-- Listing and delisting date texts of the universe file as dates or NULL.
SELECT row_no,
       CASE WHEN list_date IS NULL OR regexp_replace(list_date, '^\s+|\s+$', '', 'g') = ''
                 OR lower(regexp_replace(list_date, '^\s+|\s+$', '', 'g')) IN ('nan', 'nat', 'none') THEN NULL
            WHEN length(regexp_replace(list_date, '[^0-9]', '', 'g')) >= 8
                 THEN CAST(try_strptime(substr(regexp_replace(list_date, '[^0-9]', '', 'g'), 1, 8), '%Y%m%d') AS DATE)
       END AS list_date,
       CASE WHEN delist_date IS NULL OR regexp_replace(delist_date, '^\s+|\s+$', '', 'g') = ''
                 OR lower(regexp_replace(delist_date, '^\s+|\s+$', '', 'g')) IN ('nan', 'nat', 'none') THEN NULL
            WHEN length(regexp_replace(delist_date, '[^0-9]', '', 'g')) >= 8
                 THEN CAST(try_strptime(substr(regexp_replace(delist_date, '[^0-9]', '', 'g'), 1, 8), '%Y%m%d') AS DATE)
       END AS delist_date
FROM stock_basic

-- Raw instrument folders that cannot be rebuilt, with the first reason.
WITH d AS (
  SELECT regexp_extract(part_file, '^(.*)/[^/]*$', 1) AS instrument_directory,
         count(trade_time) AS timed
  FROM raw_bars GROUP BY 1
), e AS (
  SELECT instrument_directory,
         CASE WHEN NOT regexp_full_match(regexp_extract(instrument_directory, '([^/]*)$', 1), '.+_[A-Za-z]+')
              THEN 'bad_directory'
              WHEN timed = 0 THEN 'no_records' END AS error
  FROM d
)
SELECT instrument_directory, error FROM e WHERE error IS NOT NULL

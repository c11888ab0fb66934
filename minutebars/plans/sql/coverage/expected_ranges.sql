SELECT symbol, exchange, listing_date, delisting_date, universe_status, expected_start_date, expected_end_date
FROM ranges

SELECT symbol, exchange, listing_date, delisting_date, status FROM listings

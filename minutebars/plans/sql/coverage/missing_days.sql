SELECT symbol, exchange, trade_date FROM missing

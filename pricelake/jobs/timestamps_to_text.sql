SELECT ticker, strftime(Date, '%Y-%m-%d') AS Date, Open, High, Low, Close, Volume, Dividends, batch_id,
       strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS landed_at
FROM landed_bars

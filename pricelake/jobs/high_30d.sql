WITH silver AS (SELECT ticker, Date AS trade_date, CASE WHEN CAST(Close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Close END AS price FROM landed_bars)
SELECT ticker, trade_date, price, max(price) OVER (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS high_30d
FROM silver

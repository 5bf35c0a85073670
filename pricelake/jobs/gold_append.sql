WITH silver AS (SELECT ticker, Date AS trade_date, CASE WHEN CAST(Close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Close END AS price FROM landed_bars)
SELECT ticker, trade_date, price,
       avg(price) OVER w7 AS moving_avg_7d,
       avg(price) OVER w30 AS moving_avg_30d,
       stddev_samp(price) OVER w30 AS volatility_30d,
       max(price) OVER w30 AS high_30d,
       min(price) OVER w30 AS low_30d
FROM silver
WINDOW w7 AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)

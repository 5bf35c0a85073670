WITH clean AS (
    SELECT upper(trim(ticker)) AS ticker, Date,
           CASE WHEN CAST(Open AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Open END AS Open, CASE WHEN CAST(High AS VARCHAR) ILIKE '%nan' THEN NULL ELSE High END AS High, CASE WHEN CAST(Low AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Low END AS Low, CASE WHEN CAST(Close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Close END AS Close,
           Volume, Dividends, batch_id, landed_at
    FROM landed_bars
    WHERE Date IS NOT NULL
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, Date
            ORDER BY landed_at DESC, batch_id DESC, Close DESC NULLS LAST, High DESC NULLS LAST,
                     Low DESC NULLS LAST, Open DESC NULLS LAST, Volume DESC NULLS LAST, Dividends DESC NULLS LAST) AS rn
        FROM clean)
    WHERE rn = 1
),
silver AS (SELECT ticker, Date AS trade_date, Close AS price FROM cur),
gold AS (
SELECT ticker, trade_date, price,
       avg(price) OVER w7 AS moving_avg_7d,
       avg(price) OVER w30 AS moving_avg_30d,
       stddev_samp(price) OVER w30 AS volatility_30d,
       max(price) OVER w30 AS high_30d,
       min(price) OVER w30 AS low_30d
FROM silver
WINDOW w7 AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
d AS (
    SELECT ticker,
           lag(round(moving_avg_7d, 6) - round(moving_avg_30d, 6)) OVER w > 0 AS held,
           CASE WHEN price > 0 AND lag(price) OVER w > 0 THEN price / lag(price) OVER w END AS growth
    FROM gold WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, count(growth) AS bars, count(growth) FILTER (held) AS held_bars,
       coalesce(product(growth) FILTER (held), 1) - 1 AS strategy_return,
       coalesce(product(growth), 1) - 1 AS buy_and_hold_return
FROM d GROUP BY ticker

WITH new_clean AS (
    SELECT upper(trim(ticker)) AS ticker, Date,
           CASE WHEN CAST(Open AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Open END AS Open, CASE WHEN CAST(High AS VARCHAR) ILIKE '%nan' THEN NULL ELSE High END AS High, CASE WHEN CAST(Low AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Low END AS Low, CASE WHEN CAST(Close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Close END AS Close,
           Volume, Dividends, batch_id, landed_at
    FROM landed_bars
    WHERE Date IS NOT NULL
),
new_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, Date
            ORDER BY landed_at DESC, batch_id DESC, Close DESC NULLS LAST, High DESC NULLS LAST,
                     Low DESC NULLS LAST, Open DESC NULLS LAST, Volume DESC NULLS LAST, Dividends DESC NULLS LAST) AS rn
        FROM new_clean)
    WHERE rn = 1
),
new_silver AS (SELECT ticker, Date AS trade_date, Close AS price FROM new_cur),
new_gold AS (
SELECT ticker, trade_date, price,
       list(CAST(trade_date AS VARCHAR) || ' ' || coalesce(CAST(price AS VARCHAR), '-')) OVER w30 AS frame,
       avg(price) OVER w7 AS moving_avg_7d,
       avg(price) OVER w30 AS moving_avg_30d,
       stddev_samp(price) OVER w30 AS volatility_30d,
       max(price) OVER w30 AS high_30d,
       min(price) OVER w30 AS low_30d
FROM new_silver
WINDOW w7 AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
old_clean AS (
    SELECT upper(trim(ticker)) AS ticker, Date,
           CASE WHEN CAST(Open AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Open END AS Open, CASE WHEN CAST(High AS VARCHAR) ILIKE '%nan' THEN NULL ELSE High END AS High, CASE WHEN CAST(Low AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Low END AS Low, CASE WHEN CAST(Close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE Close END AS Close,
           Volume, Dividends, batch_id, landed_at
    FROM landed_bars
    WHERE Date IS NOT NULL AND landed_at < TIMESTAMP '2026-07-01 00:00:00'
),
old_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, Date
            ORDER BY landed_at DESC, batch_id DESC, Close DESC NULLS LAST, High DESC NULLS LAST,
                     Low DESC NULLS LAST, Open DESC NULLS LAST, Volume DESC NULLS LAST, Dividends DESC NULLS LAST) AS rn
        FROM old_clean)
    WHERE rn = 1
),
old_silver AS (SELECT ticker, Date AS trade_date, Close AS price FROM old_cur),
old_gold AS (
SELECT ticker, trade_date, price,
       list(CAST(trade_date AS VARCHAR) || ' ' || coalesce(CAST(price AS VARCHAR), '-')) OVER w30 AS frame,
       avg(price) OVER w7 AS moving_avg_7d,
       avg(price) OVER w30 AS moving_avg_30d,
       stddev_samp(price) OVER w30 AS volatility_30d,
       max(price) OVER w30 AS high_30d,
       min(price) OVER w30 AS low_30d
FROM old_silver
WINDOW w7 AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY ticker ORDER BY trade_date ASC NULLS FIRST, price ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT n.ticker, n.trade_date, CASE WHEN o.ticker IS NULL THEN 'insert' ELSE 'update' END AS change, n.price,
       n.moving_avg_7d, n.moving_avg_30d, n.volatility_30d, n.high_30d, n.low_30d
FROM new_gold n LEFT JOIN old_gold o ON n.ticker = o.ticker AND n.trade_date = o.trade_date
WHERE o.ticker IS NULL OR n.frame <> o.frame

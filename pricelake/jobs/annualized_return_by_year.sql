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
ret AS (
    SELECT ticker, Date, Close,
           lag(Close) OVER (PARTITION BY ticker ORDER BY Date) AS prev_close
    FROM cur
),
returns AS (
    SELECT ticker, Date, Close, prev_close,
           CASE WHEN Close > 0 AND prev_close > 0 THEN Close / prev_close - 1 END AS simple_return,
           CASE WHEN Close > 0 AND prev_close > 0 THEN ln(Close / prev_close) END AS log_return
    FROM ret
)
SELECT ticker, year(Date) AS year,
       min(CASE WHEN Close > 0 THEN Date END) AS first_date,
       max(CASE WHEN Close > 0 THEN Date END) AS last_date,
       arg_min(Close, CASE WHEN Close > 0 THEN Date END) AS first_close,
       arg_max(Close, CASE WHEN Close > 0 THEN Date END) AS last_close,
       arg_max(Close, CASE WHEN Close > 0 THEN Date END) / arg_min(Close, CASE WHEN Close > 0 THEN Date END) - 1 AS year_return,
       count(simple_return) AS returns,
       stddev_samp(simple_return) * sqrt(252) AS annual_volatility
FROM returns GROUP BY ticker, year(Date)

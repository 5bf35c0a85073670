WITH days AS (
    SELECT DISTINCT upper(trim(ticker)) AS ticker, CAST(Date AS DATE) AS d FROM landed_bars WHERE Date IS NOT NULL
),
span AS (SELECT ticker, min(d) AS lo, max(d) AS hi FROM days GROUP BY ticker),
cal AS (
    SELECT ticker, CAST(g.generate_series AS DATE) AS d
    FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g
),
missing AS (
    SELECT c.ticker, c.d FROM cal c
    WHERE isodow(c.d) <= 5 AND NOT EXISTS (SELECT 1 FROM days x WHERE x.ticker = c.ticker AND x.d = c.d)
),
numbered AS (
    SELECT ticker, d,
           (date_diff('day', DATE '1970-01-05', d) // 7) * 5 + (date_diff('day', DATE '1970-01-05', d) % 7) AS wk
    FROM missing
),
grp AS (SELECT *, wk - row_number() OVER (PARTITION BY ticker ORDER BY d) AS g FROM numbered)
SELECT ticker, CAST(min(d) AS TIMESTAMP) AS gap_start, CAST(max(d) AS TIMESTAMP) AS gap_end,
       CAST(count(*) AS INTEGER) AS missing_days
FROM grp GROUP BY ticker, g

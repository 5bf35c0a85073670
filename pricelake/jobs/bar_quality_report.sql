WITH t AS (SELECT *, upper(trim(ticker)) AS k FROM landed_bars),
base AS (
    SELECT k AS ticker, count(*) AS rows,
           count(*) FILTER (WHERE Date IS NULL) AS null_date,
           count(*) FILTER (WHERE Close IS NULL OR isnan(Close) OR Close <= 0) AS bad_close,
           count(*) FILTER (WHERE High < Low) AS high_below_low,
           count(*) FILTER (WHERE Volume IS NULL) AS null_volume
    FROM t GROUP BY k
),
dist AS (SELECT k, count(*) AS n FROM (SELECT DISTINCT * FROM t) GROUP BY k),
ver AS (
    SELECT k, count(*) AS restated_keys FROM (
        SELECT k, Date FROM (SELECT DISTINCT k, Date, Open, High, Low, Close, Volume FROM t WHERE Date IS NOT NULL)
        GROUP BY k, Date HAVING count(*) >= 2)
    GROUP BY k
)
SELECT b.ticker, b.rows, b.null_date, b.bad_close, b.high_below_low, b.null_volume,
       b.rows - d.n AS repeat_rows, coalesce(v.restated_keys, 0) AS restated_keys
FROM base b JOIN dist d ON d.k = b.ticker LEFT JOIN ver v ON v.k = b.ticker

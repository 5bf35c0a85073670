WITH checked AS (
    SELECT request_id, ticker AS raw_ticker, nullif(trim(ticker), '') AS ticker, period, interval, as_of,
           CASE
             WHEN ticker IS NULL OR trim(ticker) = '' THEN 'missing_ticker'
             WHEN regexp_matches(trim(ticker), '\s') THEN 'multiple_tickers'
             WHEN period IS NULL OR NOT regexp_full_match(period, '(max|ytd|[0-9]*[1-9][0-9]*(d|wk|mo|y))') THEN 'bad_period'
             WHEN interval IS NULL OR NOT regexp_full_match(interval, '([0-9]*[1-9][0-9]*(m|h)|1d|1wk|1mo|3mo)') THEN 'bad_interval'
           END AS reason
    FROM bar_requests
),
reqs AS (SELECT request_id, upper(ticker) AS ticker, period, as_of FROM checked WHERE reason IS NULL AND interval = '1d'),
days AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, Date FROM landed_bars WHERE Date IS NOT NULL),
latest AS (SELECT ticker, max(Date) AS latest FROM days GROUP BY ticker),
r AS (SELECT reqs.*, coalesce(reqs.as_of, latest.latest) AS end_ts FROM reqs LEFT JOIN latest USING (ticker)),
hits AS (
    SELECT r.request_id, d.Date FROM r JOIN days d ON d.ticker = r.ticker
    WHERE (d.Date <= r.end_ts AND (
        r.period = 'max'
        OR (r.period = 'ytd' AND d.Date >= make_timestamp(year(r.end_ts), 1, 1, 0, 0, 0))
        OR (r.period LIKE '%wk' AND d.Date > r.end_ts - to_days(7 * TRY_CAST(regexp_extract(r.period, '^([0-9]+)', 1) AS INTEGER)))
        OR (r.period LIKE '%mo' AND d.Date > r.end_ts - to_months(TRY_CAST(regexp_extract(r.period, '^([0-9]+)', 1) AS INTEGER)))
        OR (r.period LIKE '%y' AND r.period <> 'max' AND d.Date > r.end_ts - to_years(TRY_CAST(regexp_extract(r.period, '^([0-9]+)', 1) AS INTEGER)))
        OR (r.period NOT LIKE '%wk' AND r.period LIKE '%d' AND d.Date > r.end_ts - to_days(TRY_CAST(regexp_extract(r.period, '^([0-9]+)', 1) AS INTEGER)))))
)
SELECT r.request_id, r.ticker, r.period, count(h.Date) AS bars, min(h.Date) AS first_date, max(h.Date) AS last_date
FROM r LEFT JOIN hits h USING (request_id)
GROUP BY r.request_id, r.ticker, r.period

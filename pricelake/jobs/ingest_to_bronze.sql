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
counts AS (SELECT request_id, count(*) AS n FROM download_rows GROUP BY 1),
pick AS (
    SELECT c.request_id, c.ticker, c.period, c.as_of
    FROM checked c JOIN counts USING (request_id)
    WHERE c.reason IS NULL
    ORDER BY counts.n DESC, c.request_id
    LIMIT 1
),
conformed AS (
    SELECT d.request_id, coalesce(d.Date, d.Datetime) AS Date,
           CASE WHEN CAST(d.Open AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d.Open END AS Open, CASE WHEN CAST(d.High AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d.High END AS High, CASE WHEN CAST(d.Low AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d.Low END AS Low, CASE WHEN CAST(d.Close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d.Close END AS Close,
           CASE WHEN CAST(d.Volume AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(CASE WHEN CAST(d.Volume AS VARCHAR) ILIKE '%nan' THEN 0 ELSE d.Volume END AS BIGINT) END AS Volume, d.Dividends
    FROM download_rows d JOIN pick USING (request_id)
    WHERE coalesce(d.Date, d.Datetime) IS NOT NULL
),
ends AS (SELECT coalesce(pick.as_of, (SELECT max(Date) FROM conformed)) AS end_ts, pick.period, pick.ticker FROM pick),
batch AS (
    SELECT c.Date, c.Open, c.High, c.Low, c.Close, c.Volume, c.Dividends, e.ticker
    FROM conformed c, ends e
    WHERE (c.Date <= e.end_ts AND (
        e.period = 'max'
        OR (e.period = 'ytd' AND c.Date >= make_timestamp(year(e.end_ts), 1, 1, 0, 0, 0))
        OR (e.period LIKE '%wk' AND c.Date > e.end_ts - to_days(7 * TRY_CAST(regexp_extract(e.period, '^([0-9]+)', 1) AS INTEGER)))
        OR (e.period LIKE '%mo' AND c.Date > e.end_ts - to_months(TRY_CAST(regexp_extract(e.period, '^([0-9]+)', 1) AS INTEGER)))
        OR (e.period LIKE '%y' AND e.period <> 'max' AND c.Date > e.end_ts - to_years(TRY_CAST(regexp_extract(e.period, '^([0-9]+)', 1) AS INTEGER)))
        OR (e.period NOT LIKE '%wk' AND e.period LIKE '%d' AND c.Date > e.end_ts - to_days(TRY_CAST(regexp_extract(e.period, '^([0-9]+)', 1) AS INTEGER)))))
)
SELECT * FROM batch

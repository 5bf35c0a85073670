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
valid AS (SELECT request_id, ticker, period, as_of FROM checked WHERE reason IS NULL),
conformed AS (
    SELECT d.request_id, coalesce(d.Date, d.Datetime) AS Date,
           CASE WHEN CAST(d.Open AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d.Open END AS Open, CASE WHEN CAST(d.High AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d.High END AS High, CASE WHEN CAST(d.Low AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d.Low END AS Low, CASE WHEN CAST(d.Close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE d.Close END AS Close,
           CASE WHEN CAST(d.Volume AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(CASE WHEN CAST(d.Volume AS VARCHAR) ILIKE '%nan' THEN 0 ELSE d.Volume END AS BIGINT) END AS Volume, d.Dividends
    FROM download_rows d JOIN valid USING (request_id)
    WHERE coalesce(d.Date, d.Datetime) IS NOT NULL
),
latest AS (SELECT request_id, max(Date) AS latest FROM conformed GROUP BY request_id),
j AS (
    SELECT c.*, v.ticker, v.period, coalesce(v.as_of, l.latest) AS end_ts
    FROM conformed c JOIN valid v USING (request_id) JOIN latest l USING (request_id)
),
bars AS (
SELECT request_id, ticker, Date, Open, High, Low, Close, Volume, Dividends FROM j
WHERE (Date <= end_ts AND (
        period = 'max'
        OR (period = 'ytd' AND Date >= make_timestamp(year(end_ts), 1, 1, 0, 0, 0))
        OR (period LIKE '%wk' AND Date > end_ts - to_days(7 * TRY_CAST(regexp_extract(period, '^([0-9]+)', 1) AS INTEGER)))
        OR (period LIKE '%mo' AND Date > end_ts - to_months(TRY_CAST(regexp_extract(period, '^([0-9]+)', 1) AS INTEGER)))
        OR (period LIKE '%y' AND period <> 'max' AND Date > end_ts - to_years(TRY_CAST(regexp_extract(period, '^([0-9]+)', 1) AS INTEGER)))
        OR (period NOT LIKE '%wk' AND period LIKE '%d' AND Date > end_ts - to_days(TRY_CAST(regexp_extract(period, '^([0-9]+)', 1) AS INTEGER)))))
),
fetched AS (
    SELECT upper(b.ticker) AS ticker, b.Date, b.Open, b.High, b.Low, b.Close, b.Volume
    FROM bars b JOIN bar_requests r USING (request_id)
    WHERE r.interval = '1d' AND b.Close > 0
    QUALIFY row_number() OVER (
        PARTITION BY upper(b.ticker), b.Date
        ORDER BY r.requested_at DESC, request_id DESC, b.Close DESC NULLS LAST, b.High DESC NULLS LAST,
                 b.Low DESC NULLS LAST, b.Open DESC NULLS LAST, b.Volume DESC NULLS LAST) = 1
),
clean AS (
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
usable AS (SELECT ticker, Date, Open, High, Low, Close, Volume FROM cur WHERE Close > 0)
SELECT *, 'landed' AS source FROM usable
UNION ALL
SELECT *, 'download' AS source FROM fetched f
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.ticker IS NOT DISTINCT FROM f.ticker AND u.Date = f.Date)

WITH checked AS (
    SELECT request_id, ticker AS raw_ticker, nullif(trim(ticker), '') AS ticker, period, interval, as_of,
           CASE
             WHEN ticker IS NULL OR trim(ticker) = '' THEN 'missing_ticker'
             WHEN regexp_matches(trim(ticker), '\s') THEN 'multiple_tickers'
             WHEN period IS NULL OR NOT regexp_full_match(period, '(max|ytd|[0-9]*[1-9][0-9]*(d|wk|mo|y))') THEN 'bad_period'
             WHEN interval IS NULL OR NOT regexp_full_match(interval, '([0-9]*[1-9][0-9]*(m|h)|1d|1wk|1mo|3mo)') THEN 'bad_interval'
           END AS reason
    FROM bar_requests
)
SELECT request_id, ticker, period, interval,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM checked

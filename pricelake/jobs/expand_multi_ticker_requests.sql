WITH s AS (
    SELECT request_id, period, interval, as_of, string_split_regex(trim(ticker), '\s+') AS parts
    FROM bar_requests WHERE ticker IS NOT NULL AND trim(ticker) <> ''
)
SELECT request_id, CAST(i AS INTEGER) AS position, parts[i] AS ticker, period, interval, as_of
FROM s, range(1, len(parts) + 1) AS t(i)

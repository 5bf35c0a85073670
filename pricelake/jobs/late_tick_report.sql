WITH trades AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tick_id
            ORDER BY received_at ASC, price DESC NULLS LAST, size DESC NULLS LAST, ts DESC NULLS LAST,
                     venue DESC NULLS LAST, ticker DESC NULLS LAST, conditions DESC NULLS LAST) AS rn
        FROM trade_ticks)
    WHERE rn = 1
),
d AS (SELECT upper(ticker) AS ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM trades)
SELECT ticker, day, count(*) AS trades, count(*) FILTER (WHERE delay > 300) AS late_trades,
       max(delay) AS max_delay_seconds
FROM d GROUP BY 1, 2

WITH latest AS (
    SELECT ticker, max(Date) AS as_of FROM landed_bars WHERE Date IS NOT NULL GROUP BY ticker
)
SELECT b.* FROM landed_bars b JOIN latest l USING (ticker)
WHERE b.Date > l.as_of - INTERVAL 1 YEAR AND b.Date <= l.as_of

SELECT * FROM landed_bars
WHERE ticker IN (SELECT DISTINCT ticker FROM landed_bars ORDER BY ticker LIMIT 3)

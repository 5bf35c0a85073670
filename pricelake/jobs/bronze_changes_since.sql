SELECT * FROM landed_bars WHERE landed_at > TIMESTAMPTZ '2026-06-30 00:00:00+00'

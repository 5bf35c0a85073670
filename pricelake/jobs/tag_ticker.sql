SELECT d.*, r.ticker FROM download_rows d LEFT JOIN bar_requests r USING (request_id)

-- Distinct store writes with their expiry.
SELECT DISTINCT ip, request_count, click_view_ratio, categories_count, written_at, ttl_seconds, window_end,
       detector, batch_id, written_at + ttl_seconds * INTERVAL 1 SECOND AS expires_at
FROM blocklist_writes

-- Distinct writes and window-end-to-receipt delay per detector batch.
WITH d AS (SELECT DISTINCT ip, request_count, click_view_ratio, categories_count, written_at, ttl_seconds,
                  window_end, detector, batch_id FROM blocklist_writes)
SELECT detector, batch_id, count(*) AS writes, min(written_at) AS first_written_at,
       min((epoch_us(written_at) - epoch_us(window_end)) // 1000) AS min_delay_ms,
       max((epoch_us(written_at) - epoch_us(window_end)) // 1000) AS max_delay_ms
FROM d GROUP BY detector, batch_id

-- Addresses blocked at 2026-03-02 12:00:00 UTC with their current write.
WITH cur AS (
  SELECT *, written_at + ttl_seconds * INTERVAL 1 SECOND AS expires_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY written_at DESC NULLS LAST, request_count DESC NULLS LAST,
           window_end DESC NULLS LAST, click_view_ratio DESC NULLS LAST, categories_count DESC NULLS LAST,
           ttl_seconds DESC NULLS LAST) AS rn
    FROM blocklist_writes WHERE written_at <= TIMESTAMPTZ '2026-03-02 12:00:00+00') WHERE rn = 1)
SELECT ip, request_count, click_view_ratio, categories_count, window_end, written_at, expires_at
FROM cur WHERE TIMESTAMPTZ '2026-03-02 12:00:00+00' < expires_at

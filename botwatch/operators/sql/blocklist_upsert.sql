-- Latest write per address, nulls ranking lowest, with its expiry.
SELECT ip, request_count, click_view_ratio, categories_count, window_end, written_at,
       written_at + ttl_seconds * INTERVAL 1 SECOND AS expires_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY written_at DESC NULLS LAST, request_count DESC NULLS LAST,
         window_end DESC NULLS LAST, click_view_ratio DESC NULLS LAST, categories_count DESC NULLS LAST,
         ttl_seconds DESC NULLS LAST) AS rn
  FROM blocklist_writes) WHERE rn = 1

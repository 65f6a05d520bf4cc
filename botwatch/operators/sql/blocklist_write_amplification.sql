-- Store writes per detector and hour.
WITH d AS (SELECT ip, request_count, click_view_ratio, categories_count, written_at, ttl_seconds, window_end,
                  detector, batch_id, count(*) AS copies
           FROM blocklist_writes GROUP BY ALL),
b AS (SELECT detector, date_trunc('hour', written_at) AS hour, ip, batch_id,
             count(*) AS distinct_rows, sum(copies) AS copies FROM d GROUP BY ALL)
SELECT detector, hour, sum(copies)::BIGINT AS writes, sum(distinct_rows)::BIGINT AS distinct_writes,
       (sum(copies) - sum(distinct_rows))::BIGINT AS repeated, count(DISTINCT ip) AS addresses,
       max(distinct_rows) AS max_per_ip_batch
FROM b GROUP BY detector, hour

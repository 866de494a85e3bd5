SELECT polled_at, count(*) AS raw_rows, count(DISTINCT order_id) AS orders,
       count(*) - count(DISTINCT order_id) AS duplicates,
       count(*) FILTER (WHERE feed_rank = 1) AS structure_rows
FROM market_feed
WHERE feed_rank IN (0, 1)
GROUP BY polled_at

WITH regional AS (SELECT * FROM market_feed WHERE feed_rank = 0 AND region_id IS NOT NULL),
newest AS (SELECT region_id, max(polled_at) AS polled_at FROM regional GROUP BY region_id),
last AS (SELECT region_id, max(page) AS pages FROM regional JOIN newest USING (region_id, polled_at) GROUP BY region_id),
numbered AS (SELECT region_id, CAST(unnest(range(1, pages + 1)) AS INTEGER) AS page FROM last)
SELECT region_id, page,
       'https://market.example.net/v3/markets/' || region_id || '/orders/?datasource=main&order_type=all&page=' || page AS url
FROM numbered

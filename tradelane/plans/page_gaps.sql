WITH seen AS (
    SELECT DISTINCT polled_at, region_id, page
    FROM market_feed WHERE feed_rank = 0 AND region_id IS NOT NULL
),
last_pages AS (
    SELECT polled_at, region_id, max(page) AS last_page FROM seen GROUP BY polled_at, region_id
),
expected AS (
    SELECT polled_at, region_id, CAST(unnest(range(1, last_page + 1)) AS INTEGER) AS page FROM last_pages
)
SELECT polled_at, region_id, page FROM expected
EXCEPT
SELECT polled_at, region_id, page FROM seen

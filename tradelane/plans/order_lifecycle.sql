WITH book_rows AS (
    SELECT * FROM market_feed WHERE feed_rank IN (0, 1)
),
first_seen AS (
    SELECT * FROM book_rows
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY polled_at, feed_rank, page, pos) = 1
),
last_seen AS (
    SELECT * FROM book_rows
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY polled_at DESC, feed_rank, page, pos) = 1
),
polls AS (
    SELECT order_id, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
           count(DISTINCT polled_at) AS n_polls
    FROM book_rows GROUP BY order_id
)
SELECT f.order_id, f.type_id, f.location_id, f.is_buy_order, f.price, f.volume_total, f."range", f.duration,
       CASE WHEN regexp_full_match(f.issued, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(f.issued, '%Y-%m-%dT%H:%M:%SZ') END AS issued,
       l.volume_remain, p.first_poll AS create_date,
       CASE WHEN p.n_polls > 1 THEN p.last_poll END AS update_date, p.n_polls
FROM first_seen f
JOIN last_seen l ON l.order_id = f.order_id
JOIN polls p ON p.order_id = f.order_id

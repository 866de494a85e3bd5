WITH book_rows AS (
    SELECT * FROM market_feed WHERE feed_rank IN (0, 1)
),
current_rows AS (
    SELECT * FROM book_rows WHERE polled_at = (SELECT max(polled_at) FROM book_rows)
),
winners AS (
    SELECT * FROM current_rows
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_rank, page, pos) = 1
),
snapshot AS (
    SELECT order_id, type_id, location_id, is_buy_order, price, volume_total, volume_remain, min_volume,
           "range", duration,
           CASE WHEN regexp_full_match(issued, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(issued, '%Y-%m-%dT%H:%M:%SZ') END AS issued,
           polled_at AS last_update
    FROM winners
)
SELECT DISTINCT region_id, type_id,
       'https://market.example.net/v3/markets/' || CAST(region_id AS VARCHAR)
       || '/history/?datasource=main&type_id=' || CAST(type_id AS VARCHAR) AS url
FROM winners
WHERE feed_rank = 0 AND region_id IS NOT NULL

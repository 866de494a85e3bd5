WITH own AS (
    SELECT * FROM market_feed WHERE feed = 'character'
)
SELECT order_id, type_id, location_id, is_buy_order, price, volume_total, volume_remain, min_volume,
       "range", duration, CASE WHEN regexp_full_match(issued, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(issued, '%Y-%m-%dT%H:%M:%SZ') END AS issued, polled_at AS last_update
FROM own
WHERE polled_at = (SELECT max(polled_at) FROM own)

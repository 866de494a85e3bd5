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
),
item_types AS (
    SELECT type_id, name, description, group_id, packaged_volume, volume,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 633)[-1].value) AS INTEGER) AS metalevel,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 422)[-1].value) AS INTEGER) AS techlevel,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 1692)[-1].value) AS INTEGER) AS metagroup,
           fetched_at AS last_update
    FROM type_payloads
    QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY fetched_at) = 1
),
catalog AS (
    SELECT t.type_id, t.name AS type_name, t.group_id, g.name AS group_name, g.category_id,
           c.name AS cat_name, t.packaged_volume, t.volume, t.metalevel, t.techlevel, t.metagroup
    FROM item_types t
    LEFT JOIN item_groups g ON g.group_id = t.group_id
    LEFT JOIN item_categories c ON c.category_id = g.category_id
),
directory AS (
    SELECT location_id,
           CASE WHEN status = 200 THEN name END AS name,
           CASE WHEN location_id < 1000000000000 THEN 'station' ELSE 'structure' END AS pos_type,
           status = 200 AS acl,
           CASE WHEN status = 200 THEN owner_id END AS owner_id,
           CASE WHEN status = 200 THEN system_id END AS system_id,
           CASE WHEN status = 200 THEN solar_system_id END AS solar_system_id,
           fetched_at AS last_update
    FROM location_replies
    WHERE status IN (200, 403)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC) = 1
),
book_orders AS (
    SELECT s.*, c.type_name, c.cat_name, d.name
    FROM snapshot s
    JOIN catalog c ON c.type_id = s.type_id
    JOIN directory d ON d.location_id = s.location_id
    WHERE c.type_name IS NOT NULL AND c.cat_name IS NOT NULL AND d.name IS NOT NULL
      AND s.is_buy_order IS NOT NULL
),
book AS (
    SELECT is_buy_order, type_id, location_id, name, type_name, cat_name,
           CAST(coalesce(sum(volume_remain), 0) AS BIGINT) AS volume,
           min(price) AS price_min, max(price) AS price_max, count(*) AS order_count
    FROM book_orders
    GROUP BY is_buy_order, type_id, location_id, name, type_name, cat_name
)
SELECT * FROM book

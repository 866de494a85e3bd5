WITH snapshot AS (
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
    SELECT * FROM snapshot
),
types AS (
    WITH item_types AS (
        SELECT type_id, name, description, group_id, packaged_volume, volume,
               TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 633)[-1].value) AS INTEGER) AS metalevel,
               TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 422)[-1].value) AS INTEGER) AS techlevel,
               TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 1692)[-1].value) AS INTEGER) AS metagroup,
               fetched_at AS last_update
        FROM type_payloads
        QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY fetched_at) = 1
    )
    SELECT * FROM item_types
),
asks AS (
    SELECT type_id, price, volume_remain AS units,
           sum(volume_remain) OVER (PARTITION BY type_id ORDER BY price, order_id) AS upto
    FROM snapshot WHERE NOT is_buy_order AND location_id = 60008123 AND price IS NOT NULL AND volume_remain > 0
),
bids AS (
    SELECT type_id, price, volume_remain AS units,
           sum(volume_remain) OVER (PARTITION BY type_id ORDER BY price DESC, order_id) AS upto
    FROM snapshot WHERE is_buy_order AND location_id = 1030000000417 AND price IS NOT NULL AND volume_remain > 0
),
met AS (
    SELECT a.type_id, a.price AS ask, b.price AS bid, 1400 * t.packaged_volume AS unit_freight,
           least(a.upto, b.upto) - greatest(a.upto - a.units, b.upto - b.units) AS units
    FROM asks a
    JOIN bids b ON b.type_id = a.type_id AND a.upto - a.units < b.upto AND b.upto - b.units < a.upto
    JOIN types t ON t.type_id = a.type_id
)
SELECT type_id, CAST(sum(units) AS BIGINT) AS quantity, sum(units * ask) AS cost, sum(units * bid) AS proceeds,
       sum(units) * max(unit_freight) AS freight,
       sum(units * bid) - sum(units * ask) - sum(units) * max(unit_freight) AS profit,
       max(ask) AS ask_limit, min(bid) AS bid_limit
FROM met WHERE bid - ask - unit_freight > 0
GROUP BY type_id

WITH contracts AS (
    WITH first_sighting AS (
        SELECT * FROM contract_feed
        QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY polled_at, region_rank, page, pos) = 1
    ),
    last_poll AS (
        SELECT contract_id, max(polled_at) AS last_update FROM contract_feed GROUP BY contract_id
    )
    SELECT f.contract_id, f.region_id, f.type, f.issuer_id, f.issuer_corporation_id, f.start_location_id,
           f.end_location_id, f.price, f.reward, f.collateral, f.buyout, f.volume, f.days_to_complete, f.title,
           coalesce(CAST(f.for_corporation AS VARCHAR) <> 'nan' AND f.for_corporation > 0, false) AS for_corporation,
           CASE WHEN regexp_full_match(f.date_issued, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(f.date_issued, '%Y-%m-%dT%H:%M:%SZ') END AS date_issued, CASE WHEN regexp_full_match(f.date_expired, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(f.date_expired, '%Y-%m-%dT%H:%M:%SZ') END AS date_expired,
           l.last_update
    FROM first_sighting f JOIN last_poll l ON l.contract_id = f.contract_id
),
lines AS (
    WITH lines AS (
        SELECT contract_id, record_id, type_id,
               CASE WHEN CAST(item_id AS VARCHAR) <> 'nan' AND item_id > 0 THEN CAST(trunc(item_id) AS BIGINT) END AS item_id,
               quantity, coalesce(is_included, false) AS is_included,
               coalesce(CAST(is_blueprint_copy AS VARCHAR) <> 'nan' AND is_blueprint_copy > 0, false) AS is_blueprint_copy,
               CASE WHEN CAST(material_efficiency AS VARCHAR) <> 'nan' THEN material_efficiency END AS material_efficiency,
               CASE WHEN CAST(time_efficiency AS VARCHAR) <> 'nan' THEN time_efficiency END AS time_efficiency,
               CASE WHEN CAST(runs AS VARCHAR) <> 'nan' THEN runs END AS runs,
               fetched_at AS last_update
        FROM contract_lines
        WHERE contract_id IN (SELECT contract_id FROM contract_feed WHERE type = 'item_exchange')
    )
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY contract_id, item_id, record_id, quantity ORDER BY last_update) = 1
),
snapshot AS (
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
valued AS (
    SELECT l.contract_id, l.is_included, l.quantity,
           CASE WHEN NOT l.is_blueprint_copy THEN (
               SELECT max(s.price) FROM snapshot s
               WHERE s.type_id = l.type_id AND s.is_buy_order AND s.location_id = 60008123
           ) END AS unit_value
    FROM lines l
),
totals AS (
    SELECT contract_id,
           coalesce(sum(quantity * unit_value) FILTER (is_included), 0) AS value,
           coalesce(sum(quantity * unit_value) FILTER (NOT is_included), 0) AS asked_value,
           count(*) AS line_count, count(*) - count(unit_value) AS unpriced_lines
    FROM valued GROUP BY contract_id
)
SELECT c.contract_id, c.price, t.value, t.asked_value, t.value - t.asked_value - c.price AS profit,
       CASE WHEN c.price <> 0 THEN (t.value - t.asked_value - c.price) / c.price END AS margin,
       t.line_count, t.unpriced_lines, c.last_update
FROM contracts c JOIN totals t ON t.contract_id = c.contract_id
WHERE c.type = 'item_exchange'

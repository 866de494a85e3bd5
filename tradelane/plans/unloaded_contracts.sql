WITH first_sighting AS (
    SELECT * FROM contract_feed
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY polled_at, region_rank, page, pos) = 1
),
last_poll AS (
    SELECT contract_id, max(polled_at) AS last_update FROM contract_feed GROUP BY contract_id
)
SELECT contract_id, region_id FROM first_sighting
WHERE contract_id IN (SELECT contract_id FROM contract_feed WHERE type = 'item_exchange')
  AND contract_id NOT IN (SELECT contract_id FROM contract_lines WHERE contract_id IS NOT NULL)

WITH directory AS (
    SELECT location_id FROM location_replies
    WHERE status IN (200, 403)
),
ledger AS (
    SELECT location_id FROM wallet_feed
    QUALIFY row_number() OVER (PARTITION BY transaction_id, is_buy ORDER BY polled_at) = 1
)
SELECT DISTINCT location_id,
       CASE WHEN location_id < 1000000000000 THEN 'station' ELSE 'structure' END AS pos_type
FROM ledger
WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT location_id FROM directory)

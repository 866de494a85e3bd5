WITH seen AS (
    SELECT DISTINCT type_id, 'market_feed' AS source FROM market_feed WHERE type_id IS NOT NULL
    UNION SELECT DISTINCT type_id, 'contract_lines' FROM contract_lines WHERE type_id IS NOT NULL
    UNION SELECT DISTINCT type_id, 'wallet_feed' FROM wallet_feed WHERE type_id IS NOT NULL
)
SELECT type_id, list_sort(list(DISTINCT source)) AS seen_in
FROM seen
WHERE type_id NOT IN (SELECT type_id FROM type_payloads WHERE type_id IS NOT NULL)
GROUP BY type_id

WITH loads AS (
    SELECT 'orders' AS feed, (SELECT max(polled_at) FROM market_feed) AS newest, 300 AS limit_seconds
    UNION ALL SELECT 'contracts', (SELECT max(polled_at) FROM contract_feed), 300
    UNION ALL SELECT 'history', (SELECT max(fetched_at) FROM price_history), 86400
    UNION ALL SELECT 'roster', (SELECT max(fetched_at) FROM alliance_rosters), 259200
),
clock AS (SELECT max(newest) AS as_of FROM loads)
SELECT feed, newest,
       CAST(floor(date_diff('microsecond', newest, (SELECT as_of FROM clock)) / 1000000.0) AS BIGINT) AS age_seconds,
       CAST(limit_seconds AS BIGINT) AS limit_seconds,
       newest IS NULL
         OR date_diff('microsecond', newest, (SELECT as_of FROM clock)) > limit_seconds * 1000000::BIGINT AS stale
FROM loads

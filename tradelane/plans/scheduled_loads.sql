WITH RECURSIVE runs AS (
    SELECT id, time, row_number() OVER (ORDER BY id) AS place FROM run_log
), limited AS (
    SELECT place, id, time, true AS loaded, time AS last_load FROM runs WHERE place = 1
    UNION ALL
    SELECT r.place, r.id, r.time, r.time > l.last_load + INTERVAL 300 SECOND,
           CASE WHEN r.time > l.last_load + INTERVAL 300 SECOND THEN r.time ELSE l.last_load END
    FROM limited l JOIN runs r ON r.place = l.place + 1
), loads AS (
    SELECT id, time, t.table_name, loaded OR t.table_name = 'ledger' AS loaded
    FROM limited, (VALUES ('orders'), ('contracts'), ('ledger')) t(table_name)
), reached AS (
    SELECT *, max(CASE WHEN loaded THEN time END) OVER (PARTITION BY table_name ORDER BY id) AS upto FROM loads
), firsts AS (
    SELECT 'orders' AS table_name, min(polled_at) AS polled_at FROM market_feed WHERE feed_rank IN (0, 1) GROUP BY order_id
    UNION ALL
    SELECT 'contracts', min(polled_at) FROM contract_feed GROUP BY contract_id
    UNION ALL
    SELECT 'ledger', min(polled_at) FROM wallet_feed GROUP BY transaction_id, is_buy
), polls AS (
    SELECT table_name, polled_at, count(*) AS n FROM firsts GROUP BY ALL
), totals AS (
    SELECT r.id, r.table_name, r.loaded, coalesce(sum(p.n), 0)::BIGINT AS total_rows
    FROM reached r LEFT JOIN polls p ON p.table_name = r.table_name AND p.polled_at <= r.upto
    GROUP BY r.id, r.table_name, r.loaded
)
SELECT id AS run_id, table_name, loaded,
       total_rows - coalesce(lag(total_rows) OVER (PARTITION BY table_name ORDER BY id), 0) AS new_rows, total_rows
FROM totals

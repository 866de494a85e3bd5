WITH polls AS (
    SELECT polled_at, count(*) AS batch_rows FROM wallet_feed GROUP BY polled_at
),
firsts AS (
    SELECT transaction_id, is_buy, min(polled_at) AS first_poll FROM wallet_feed GROUP BY transaction_id, is_buy
),
news AS (
    SELECT first_poll AS polled_at, count(*) AS new_keys FROM firsts GROUP BY first_poll
)
SELECT p.polled_at, p.batch_rows, coalesce(n.new_keys, 0) AS new_keys,
       p.batch_rows - coalesce(n.new_keys, 0) AS known_rows,
       (SELECT count(*) FROM firsts f WHERE f.first_poll <= p.polled_at) AS ledger_rows
FROM polls p LEFT JOIN news n ON n.polled_at = p.polled_at

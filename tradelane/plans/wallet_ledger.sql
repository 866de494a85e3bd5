SELECT transaction_id, is_buy, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') END AS date, type_id, location_id, unit_price, quantity,
       client_id, journal_ref_id, is_personal,
       CASE WHEN regexp_full_match(split_part(subject, ':', 3), '-?[0-9]+')
            THEN TRY_CAST(split_part(subject, ':', 3) AS BIGINT) END AS owner_id,
       polled_at AS last_update
FROM wallet_feed
QUALIFY row_number() OVER (PARTITION BY transaction_id, is_buy ORDER BY polled_at) = 1

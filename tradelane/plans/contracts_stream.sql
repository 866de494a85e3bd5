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

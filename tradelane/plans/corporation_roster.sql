WITH latest AS (
    SELECT * FROM alliance_rosters
    QUALIFY row_number() OVER (PARTITION BY alliance_id ORDER BY fetched_at DESC) = 1
),
members AS (
    SELECT DISTINCT alliance_id, alliance_name, unnest(corporation_ids) AS corporation_id FROM latest
)
SELECT p.corporation_id, m.alliance_id, m.alliance_name, p.name, p.ticker, p.ceo_id, p.member_count,
       p.tax_rate, CASE WHEN regexp_full_match(p.date_founded, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(p.date_founded, '%Y-%m-%dT%H:%M:%SZ') END AS date_founded, p.home_station_id,
       p.fetched_at AS last_update
FROM members m
JOIN corp_profiles p ON p.corporation_id = m.corporation_id AND p.alliance_id = m.alliance_id

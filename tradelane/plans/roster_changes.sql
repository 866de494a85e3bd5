WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY alliance_id ORDER BY fetched_at DESC) AS fetch_rank
    FROM alliance_rosters
),
newer AS (
    SELECT DISTINCT alliance_id, unnest(corporation_ids) AS corporation_id FROM ranked WHERE fetch_rank = 1
),
older AS (
    SELECT DISTINCT alliance_id, unnest(corporation_ids) AS corporation_id FROM ranked WHERE fetch_rank = 2
),
twice AS (
    SELECT DISTINCT alliance_id FROM ranked WHERE fetch_rank = 2
)
SELECT alliance_id, corporation_id, 'joined' AS change FROM (
    SELECT * FROM newer WHERE corporation_id IS NOT NULL EXCEPT SELECT * FROM older
) WHERE alliance_id IN (SELECT alliance_id FROM twice)
UNION ALL
SELECT alliance_id, corporation_id, 'left' AS change FROM (
    SELECT * FROM older WHERE corporation_id IS NOT NULL EXCEPT SELECT * FROM newer
) WHERE alliance_id IN (SELECT alliance_id FROM twice)

WITH directory AS (
    SELECT location_id,
           CASE WHEN status = 200 THEN name END AS name,
           CASE WHEN location_id < 1000000000000 THEN 'station' ELSE 'structure' END AS pos_type,
           status = 200 AS acl,
           CASE WHEN status = 200 THEN owner_id END AS owner_id,
           CASE WHEN status = 200 THEN system_id END AS system_id,
           CASE WHEN status = 200 THEN solar_system_id END AS solar_system_id,
           fetched_at AS last_update
    FROM location_replies
    WHERE status IN (200, 403)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC) = 1
)
SELECT * FROM directory

WITH regions AS (
    SELECT node_id AS region_id, name AS region_name, description AS region_des, unnest(children) AS constellation_id
    FROM universe_nodes WHERE kind = 'region'
),
constellations AS (
    SELECT node_id AS constellation_id, name AS constellation_name, position AS constellation_position, children
    FROM universe_nodes WHERE kind = 'constellation'
),
listed AS (
    SELECT r.region_id, r.region_name, r.region_des, c.constellation_id, c.constellation_name,
           c.constellation_position, unnest(c.children) AS system_id
    FROM regions r JOIN constellations c ON c.constellation_id = r.constellation_id
),
systems AS (
    SELECT * FROM universe_nodes WHERE kind = 'system'
)
SELECT s.node_id AS system_id, l.constellation_id, l.region_id, s.name AS system_name,
       CAST(to_json(s.position) AS VARCHAR) AS system_position,
       CAST(to_json(s.planets) AS VARCHAR) AS system_planets,
       nullif(s.security_class, '') AS security_class, s.security_status, s.star_id,
       CAST(to_json(s.stargates) AS VARCHAR) AS stargates,
       l.constellation_name, CAST(to_json(l.constellation_position) AS VARCHAR) AS constellation_position,
       l.region_des, l.region_name
FROM listed l JOIN systems s ON s.node_id = l.system_id
QUALIFY row_number() OVER (
    PARTITION BY s.node_id
    ORDER BY (l.constellation_id = s.parent_id) DESC NULLS LAST, l.constellation_id, l.region_id) = 1

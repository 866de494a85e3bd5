SELECT DISTINCT s.system_id
FROM (
    SELECT unnest(c.children) AS system_id
    FROM universe_nodes c
    WHERE c.kind = 'constellation'
      AND c.node_id IN (SELECT unnest(children) FROM universe_nodes WHERE kind = 'region')
) s
WHERE s.system_id IS NOT NULL
  AND s.system_id NOT IN (SELECT node_id FROM universe_nodes WHERE kind = 'system')

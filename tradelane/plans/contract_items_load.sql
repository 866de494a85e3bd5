WITH lines AS (
    SELECT contract_id, record_id, type_id,
           CASE WHEN CAST(item_id AS VARCHAR) <> 'nan' AND item_id > 0 THEN CAST(trunc(item_id) AS BIGINT) END AS item_id,
           quantity, coalesce(is_included, false) AS is_included,
           coalesce(CAST(is_blueprint_copy AS VARCHAR) <> 'nan' AND is_blueprint_copy > 0, false) AS is_blueprint_copy,
           CASE WHEN CAST(material_efficiency AS VARCHAR) <> 'nan' THEN material_efficiency END AS material_efficiency,
           CASE WHEN CAST(time_efficiency AS VARCHAR) <> 'nan' THEN time_efficiency END AS time_efficiency,
           CASE WHEN CAST(runs AS VARCHAR) <> 'nan' THEN runs END AS runs,
           fetched_at AS last_update
    FROM contract_lines
    WHERE contract_id IN (SELECT contract_id FROM contract_feed WHERE type = 'item_exchange')
)
SELECT * FROM lines
QUALIFY row_number() OVER (PARTITION BY contract_id, item_id, record_id, quantity ORDER BY last_update) = 1

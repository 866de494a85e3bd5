WITH item_types AS (
    SELECT type_id, name, description, group_id, packaged_volume, volume,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 633)[-1].value) AS INTEGER) AS metalevel,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 422)[-1].value) AS INTEGER) AS techlevel,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 1692)[-1].value) AS INTEGER) AS metagroup,
           fetched_at AS last_update
    FROM type_payloads
    QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY fetched_at) = 1
),
catalog AS (
    SELECT t.type_id, t.name AS type_name, t.group_id, g.name AS group_name, g.category_id,
           c.name AS cat_name, t.packaged_volume, t.volume, t.metalevel, t.techlevel, t.metagroup
    FROM item_types t
    LEFT JOIN item_groups g ON g.group_id = t.group_id
    LEFT JOIN item_categories c ON c.category_id = g.category_id
)
SELECT * FROM catalog

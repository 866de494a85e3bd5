WITH item_types AS (
    SELECT type_id, name, description, group_id, packaged_volume, volume,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 633)[-1].value) AS INTEGER) AS metalevel,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 422)[-1].value) AS INTEGER) AS techlevel,
           TRY_CAST(trunc(list_filter(dogma_attributes, lambda a: a.attribute_id = 1692)[-1].value) AS INTEGER) AS metagroup,
           fetched_at AS last_update
    FROM type_payloads
    QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY fetched_at) = 1
)
SELECT * FROM item_types

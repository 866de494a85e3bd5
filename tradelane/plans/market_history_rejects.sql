WITH parsed AS (
    SELECT *,
           regexp_extract(request_url, '^[a-z]+://[^/]*(/[^?#]*)', 1) AS path,
           regexp_extract(request_url, '[?&]type_id=([^&#]*)', 1) AS type_text
    FROM price_history
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_extract(path, '/markets/([^/]*)', 1), '-?[0-9]+')
                THEN TRY_CAST(regexp_extract(path, '/markets/([^/]*)', 1) AS BIGINT) END AS region_key,
           CASE WHEN regexp_full_match(type_text, '-?[0-9]+') THEN TRY_CAST(type_text AS BIGINT) END AS type_key,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS day
    FROM parsed
)
SELECT * EXCLUDE (path, type_text, region_key, type_key, day),
       CASE WHEN region_key IS NULL THEN 'region_not_a_number'
            WHEN type_key IS NULL THEN 'type_not_a_number'
            ELSE 'bad_date' END AS reason
FROM typed
WHERE region_key IS NULL OR type_key IS NULL OR day IS NULL

WITH log AS (
    SELECT id, time FROM run_log
    UNION ALL SELECT coalesce(max(id), 0) + 1, TIMESTAMP '2026-11-15 12:00:00' FROM run_log
),
gaps AS (SELECT id, time, floor(date_diff('microsecond', lag(time) OVER (ORDER BY id), time) / 1000000.0) AS s FROM log)
SELECT id, time, CAST(floor(s / 86400) AS BIGINT) AS days, (s - 86400 * floor(s / 86400)) / 3600 AS hours FROM gaps

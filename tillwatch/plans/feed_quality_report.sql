-- Per feed and day: delivered rows, repeated, rejected, uncounted and late ones, and terminals.
WITH tagged AS (
    SELECT *,
           coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]'), false) AS good_time,
           coalesce(status IN ('approved', 'denied', 'reversed', 'failed', 'processing', 'refunded', 'backend_reversed'), false) AS good_status
    FROM status_counts
), placed AS (
    SELECT *, CASE WHEN good_time AND good_status
                   THEN CAST(day AS TIMESTAMP) + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 5, 2) AS INTEGER)) END AS bucket
    FROM tagged
), copies AS (
    SELECT source, day, count(*) - 1 AS repeated
    FROM status_counts
    GROUP BY series_id, day, time, status, "count", source, received_at
), repeats AS (
    SELECT source, day, sum(repeated) AS repeated FROM copies GROUP BY source, day
)
SELECT p.source, p.day, count(*) AS "rows", CAST(any_value(r.repeated) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE NOT good_time) AS bad_time,
       count(*) FILTER (WHERE good_time AND NOT good_status) AS bad_status,
       count(*) FILTER (WHERE bucket IS NOT NULL AND ("count" IS NULL OR "count" < 0)) AS bad_count,
       count(*) FILTER (WHERE received_at AT TIME ZONE 'UTC' > bucket + INTERVAL 10 MINUTE) AS late,
       count(DISTINCT series_id) AS terminals
FROM placed p JOIN repeats r ON p.source = r.source AND p.day = r.day
GROUP BY p.source, p.day

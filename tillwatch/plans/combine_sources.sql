-- One row per feed and minute with the feed's own seven sums and its priority.
WITH placed AS (
    SELECT series_id, source,
           (CAST(day AS TIMESTAMP) + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60
                                                + CAST(substr(time, 5, 2) AS INTEGER))) AT TIME ZONE 'UTC' AS bucket,
           CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 5, 2) AS INTEGER) AS minute_of_day,
           status, "count" AS n
    FROM status_counts
    WHERE regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]')
)
SELECT series_id, source,
       CAST(CASE source WHEN 'feed_a' THEN 1 WHEN 'feed_b' THEN 2 ELSE 3 END AS INTEGER) AS priority,
       bucket, min(minute_of_day) AS minute_of_day,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'approved'), 0) AS BIGINT) AS approved,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'denied'), 0) AS BIGINT) AS denied,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'reversed'), 0) AS BIGINT) AS reversed,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'failed'), 0) AS BIGINT) AS failed,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'processing'), 0) AS BIGINT) AS processing,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'refunded'), 0) AS BIGINT) AS refunded,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'backend_reversed'), 0) AS BIGINT) AS backend_reversed
FROM placed
GROUP BY series_id, source, bucket

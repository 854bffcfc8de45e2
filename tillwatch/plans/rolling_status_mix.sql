-- Sums of the four main statuses over each row and up to 19 rows before it.
WITH wide AS (
WITH placed AS (
    SELECT series_id,
           (CAST(day AS TIMESTAMP) + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60
                                                + CAST(substr(time, 5, 2) AS INTEGER))) AT TIME ZONE 'UTC' AS bucket,
           CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 5, 2) AS INTEGER) AS minute_of_day,
           status, "count" AS n
    FROM status_counts
    WHERE regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]')
)
SELECT series_id, bucket, min(minute_of_day) AS minute_of_day,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'approved'), 0) AS BIGINT) AS approved,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'denied'), 0) AS BIGINT) AS denied,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'reversed'), 0) AS BIGINT) AS reversed,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'failed'), 0) AS BIGINT) AS failed,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'processing'), 0) AS BIGINT) AS processing,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'refunded'), 0) AS BIGINT) AS refunded,
       CAST(coalesce(sum(n) FILTER (WHERE status = 'backend_reversed'), 0) AS BIGINT) AS backend_reversed
FROM placed
GROUP BY series_id, bucket
)
SELECT series_id, bucket, CAST(count(*) OVER w AS INTEGER) AS rows_in_frame,
       CAST(sum(approved) OVER w AS BIGINT) AS approved_20, CAST(sum(denied) OVER w AS BIGINT) AS denied_20,
       CAST(sum(reversed) OVER w AS BIGINT) AS reversed_20, CAST(sum(failed) OVER w AS BIGINT) AS failed_20
FROM wide
WINDOW w AS (PARTITION BY series_id ORDER BY bucket ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)

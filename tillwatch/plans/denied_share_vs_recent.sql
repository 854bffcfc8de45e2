-- Denied share of the total and denials against the last 15 rows.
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
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY bucket) - 1 AS rn FROM wide
), stats AS (
    SELECT series_id, bucket, denied,
           CAST(approved + denied + reversed + failed + processing + refunded AS BIGINT) AS total,
           CASE WHEN rn < 14 THEN 0.0 ELSE CAST(sum(denied) OVER w AS DOUBLE) END AS denied_roll30_cumsum,
           CASE WHEN rn < 14 THEN 0.0 ELSE CAST(avg(denied) OVER w AS DOUBLE) END AS denied_roll30_avg
    FROM numbered
    WINDOW w AS (PARTITION BY series_id ORDER BY bucket ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
)
SELECT series_id, bucket, total, denied,
       CASE WHEN total <> 0 THEN 100.0 * denied / total END AS denied_pct,
       denied_roll30_cumsum, denied_roll30_avg, denied - denied_roll30_avg AS denied_vs_avg
FROM stats

-- Sums and shares of the four main statuses over each terminal's latest 20 rows.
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
), latest AS (
    SELECT * FROM wide QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY bucket DESC) <= 20
), sums AS (
    SELECT series_id, CAST(count(*) AS INTEGER) AS rows_used,
           CAST(sum(approved) AS BIGINT) AS approved, CAST(sum(denied) AS BIGINT) AS denied,
           CAST(sum(reversed) AS BIGINT) AS reversed, CAST(sum(failed) AS BIGINT) AS failed
    FROM latest GROUP BY series_id
), stacked AS (
    SELECT series_id, rows_used, 'approved' AS status, approved AS n_sum, approved + denied + reversed + failed AS total FROM sums
    UNION ALL SELECT series_id, rows_used, 'denied', denied, approved + denied + reversed + failed FROM sums
    UNION ALL SELECT series_id, rows_used, 'reversed', reversed, approved + denied + reversed + failed FROM sums
    UNION ALL SELECT series_id, rows_used, 'failed', failed, approved + denied + reversed + failed FROM sums
)
SELECT series_id, status, rows_used, n_sum, CASE WHEN total <> 0 THEN CAST(n_sum AS DOUBLE) / total END AS share
FROM stacked

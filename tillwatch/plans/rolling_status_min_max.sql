-- Moving 15-row minima and maxima per terminal; warm-up rows give 0.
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
)
SELECT series_id, bucket,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(min(denied) OVER w AS DOUBLE) END AS denied_roll30_min,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(min(reversed) OVER w AS DOUBLE) END AS reversed_roll30_min,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(min(failed) OVER w AS DOUBLE) END AS failed_roll30_min,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(min(processing) OVER w AS DOUBLE) END AS processing_roll30_min,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(min(refunded) OVER w AS DOUBLE) END AS refunded_roll30_min,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(min(backend_reversed) OVER w AS DOUBLE) END AS backend_reversed_roll30_min,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(max(denied) OVER w AS DOUBLE) END AS denied_roll30_max,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(max(reversed) OVER w AS DOUBLE) END AS reversed_roll30_max,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(max(failed) OVER w AS DOUBLE) END AS failed_roll30_max,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(max(processing) OVER w AS DOUBLE) END AS processing_roll30_max,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(max(refunded) OVER w AS DOUBLE) END AS refunded_roll30_max,
       CASE WHEN rn < 14 THEN 0.0 ELSE CAST(max(backend_reversed) OVER w AS DOUBLE) END AS backend_reversed_roll30_max
FROM numbered
WINDOW w AS (PARTITION BY series_id ORDER BY bucket ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)

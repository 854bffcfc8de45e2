-- Pearson correlation of each status with approvals over 15 rows; 0 in warm-up or when constant.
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
), moments AS (
    SELECT series_id, bucket, rn, sum(approved) OVER w AS sx, sum(approved * approved) OVER w AS sxx,
           sum(denied) OVER w AS sy_denied,
           sum(denied * denied) OVER w AS syy_denied,
           sum(approved * denied) OVER w AS sxy_denied,
           sum(reversed) OVER w AS sy_reversed,
           sum(reversed * reversed) OVER w AS syy_reversed,
           sum(approved * reversed) OVER w AS sxy_reversed,
           sum(failed) OVER w AS sy_failed,
           sum(failed * failed) OVER w AS syy_failed,
           sum(approved * failed) OVER w AS sxy_failed,
           sum(processing) OVER w AS sy_processing,
           sum(processing * processing) OVER w AS syy_processing,
           sum(approved * processing) OVER w AS sxy_processing,
           sum(refunded) OVER w AS sy_refunded,
           sum(refunded * refunded) OVER w AS syy_refunded,
           sum(approved * refunded) OVER w AS sxy_refunded,
           sum(backend_reversed) OVER w AS sy_backend_reversed,
           sum(backend_reversed * backend_reversed) OVER w AS syy_backend_reversed,
           sum(approved * backend_reversed) OVER w AS sxy_backend_reversed
    FROM numbered
    WINDOW w AS (PARTITION BY series_id ORDER BY bucket ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
)
SELECT series_id, bucket,
       CASE WHEN rn < 14 OR CAST(15 * sxx - sx * sx AS DOUBLE) = 0 OR CAST(15 * syy_denied - sy_denied * sy_denied AS DOUBLE) = 0 THEN 0.0
            ELSE greatest(-1.0, least(1.0, CAST(15 * sxy_denied - sx * sy_denied AS DOUBLE) / sqrt(CAST(15 * sxx - sx * sx AS DOUBLE) * CAST(15 * syy_denied - sy_denied * sy_denied AS DOUBLE)))) END AS denied_approved_roll30_corr,
       CASE WHEN rn < 14 OR CAST(15 * sxx - sx * sx AS DOUBLE) = 0 OR CAST(15 * syy_reversed - sy_reversed * sy_reversed AS DOUBLE) = 0 THEN 0.0
            ELSE greatest(-1.0, least(1.0, CAST(15 * sxy_reversed - sx * sy_reversed AS DOUBLE) / sqrt(CAST(15 * sxx - sx * sx AS DOUBLE) * CAST(15 * syy_reversed - sy_reversed * sy_reversed AS DOUBLE)))) END AS reversed_approved_roll30_corr,
       CASE WHEN rn < 14 OR CAST(15 * sxx - sx * sx AS DOUBLE) = 0 OR CAST(15 * syy_failed - sy_failed * sy_failed AS DOUBLE) = 0 THEN 0.0
            ELSE greatest(-1.0, least(1.0, CAST(15 * sxy_failed - sx * sy_failed AS DOUBLE) / sqrt(CAST(15 * sxx - sx * sx AS DOUBLE) * CAST(15 * syy_failed - sy_failed * sy_failed AS DOUBLE)))) END AS failed_approved_roll30_corr,
       CASE WHEN rn < 14 OR CAST(15 * sxx - sx * sx AS DOUBLE) = 0 OR CAST(15 * syy_processing - sy_processing * sy_processing AS DOUBLE) = 0 THEN 0.0
            ELSE greatest(-1.0, least(1.0, CAST(15 * sxy_processing - sx * sy_processing AS DOUBLE) / sqrt(CAST(15 * sxx - sx * sx AS DOUBLE) * CAST(15 * syy_processing - sy_processing * sy_processing AS DOUBLE)))) END AS processing_approved_roll30_corr,
       CASE WHEN rn < 14 OR CAST(15 * sxx - sx * sx AS DOUBLE) = 0 OR CAST(15 * syy_refunded - sy_refunded * sy_refunded AS DOUBLE) = 0 THEN 0.0
            ELSE greatest(-1.0, least(1.0, CAST(15 * sxy_refunded - sx * sy_refunded AS DOUBLE) / sqrt(CAST(15 * sxx - sx * sx AS DOUBLE) * CAST(15 * syy_refunded - sy_refunded * sy_refunded AS DOUBLE)))) END AS refunded_approved_roll30_corr,
       CASE WHEN rn < 14 OR CAST(15 * sxx - sx * sx AS DOUBLE) = 0 OR CAST(15 * syy_backend_reversed - sy_backend_reversed * sy_backend_reversed AS DOUBLE) = 0 THEN 0.0
            ELSE greatest(-1.0, least(1.0, CAST(15 * sxy_backend_reversed - sx * sy_backend_reversed AS DOUBLE) / sqrt(CAST(15 * sxx - sx * sx AS DOUBLE) * CAST(15 * syy_backend_reversed - sy_backend_reversed * sy_backend_reversed AS DOUBLE)))) END AS backend_reversed_approved_roll30_corr
FROM moments

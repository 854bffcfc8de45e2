-- Runs of collapsed sales hours with the terminal's transactions in them and in the same hours of the 7 days before.
WITH reports AS (
    SELECT DISTINCT ON (series_id, day, time) series_id, day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, today, avg_last_month
    FROM checkouts
    WHERE coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h'), false)
      AND NOT coalesce(today < 0 OR yesterday < 0 OR same_day_last_week < 0, false)
), hits AS (
    SELECT *, hour - row_number() OVER (PARTITION BY series_id, day ORDER BY hour) AS grp
    FROM reports
    WHERE avg_last_month >= 5 AND 100.0 * (today - avg_last_month) / avg_last_month <= -80
), runs AS (
    SELECT series_id, day, min(hour) AS run_start, max(hour) AS run_end, CAST(count(*) AS INTEGER) AS run_length,
           CAST(sum(today) AS BIGINT) AS sales, sum(avg_last_month) AS expected_sales
    FROM hits GROUP BY series_id, day, grp
), minutes AS (
    SELECT series_id, day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, status, coalesce("count", 0) AS n
    FROM status_counts
    WHERE regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]')
), begins AS (
    SELECT series_id, min(day) AS first_day FROM minutes GROUP BY series_id
), matched AS (
    SELECT r.series_id, r.day, r.run_start, m.day = r.day AS same_day, m.status, m.n
    FROM runs r JOIN minutes m ON m.series_id = r.series_id AND m.hour BETWEEN r.run_start AND r.run_end AND m.day BETWEEN r.day - 7 AND r.day
), sums AS (
    SELECT series_id, day, run_start,
           sum(n) FILTER (WHERE same_day AND status = 'approved') AS approved,
           sum(n) FILTER (WHERE same_day AND status = 'denied') AS denied,
           sum(n) FILTER (WHERE same_day AND status = 'reversed') AS reversed,
           sum(n) FILTER (WHERE same_day AND status = 'failed') AS failed,
           sum(n) FILTER (WHERE same_day AND status = 'processing') AS processing,
           sum(n) FILTER (WHERE same_day AND status = 'refunded') AS refunded,
           sum(n) FILTER (WHERE same_day AND status = 'backend_reversed') AS backend_reversed,
           sum(n) FILTER (WHERE NOT same_day AND status IN ('approved', 'denied', 'reversed', 'failed', 'processing', 'refunded')) AS before
    FROM matched GROUP BY series_id, day, run_start
), filled AS (
    SELECT r.series_id, r.day, r.run_start, r.run_length, r.sales, r.expected_sales,
           CAST(coalesce(approved, 0) AS BIGINT) AS approved, CAST(coalesce(denied, 0) AS BIGINT) AS denied,
           CAST(coalesce(reversed, 0) AS BIGINT) AS reversed, CAST(coalesce(failed, 0) AS BIGINT) AS failed,
           CAST(coalesce(processing, 0) AS BIGINT) AS processing, CAST(coalesce(refunded, 0) AS BIGINT) AS refunded,
           CAST(coalesce(backend_reversed, 0) AS BIGINT) AS backend_reversed,
           CASE WHEN b.first_day <= r.day - 7 THEN coalesce(s.before, 0) / 7.0 END AS usual_total
    FROM runs r LEFT JOIN sums s USING (series_id, day, run_start) LEFT JOIN begins b ON b.series_id = r.series_id
)
SELECT series_id, day, run_start, run_length, sales, expected_sales, approved, denied, reversed, failed, processing, refunded, backend_reversed,
       approved + denied + reversed + failed + processing + refunded AS total, usual_total
FROM filled

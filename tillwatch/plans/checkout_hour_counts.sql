-- Distinct sales per terminal, UTC day and hour on a dense grid from first to last sale day.
WITH sales AS (
    SELECT series_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
           count(DISTINCT checkout_id) AS sales
    FROM checkout_events WHERE ts IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT series_id, min(day) AS first, max(day) AS last FROM sales GROUP BY series_id
), grid AS (
    SELECT series_id, CAST(d AS DATE) AS day, CAST(h AS INTEGER) AS hour
    FROM span, generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY) t(d), range(24) r(h)
)
SELECT g.series_id, g.day, g.hour, CAST(coalesce(s.sales, 0) AS BIGINT) AS sales
FROM grid g LEFT JOIN sales s USING (series_id, day, hour)

-- Today with yesterday, the same day last week and complete 7- and 28-day means per terminal and hour.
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
), counts AS (
    SELECT g.series_id, g.day, g.hour, CAST(coalesce(s.sales, 0) AS BIGINT) AS sales
    FROM grid g LEFT JOIN sales s USING (series_id, day, hour)
)
SELECT series_id, day, hour, sales AS today,
       lag(sales, 1) OVER h AS yesterday,
       lag(sales, 7) OVER h AS same_day_last_week,
       CASE WHEN count(*) OVER wk = 7 THEN avg(sales) OVER wk END AS avg_last_week,
       CASE WHEN count(*) OVER mo = 28 THEN avg(sales) OVER mo END AS avg_last_month
FROM counts
WINDOW h AS (PARTITION BY series_id, hour ORDER BY day),
       wk AS (PARTITION BY series_id, hour ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       mo AS (PARTITION BY series_id, hour ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)

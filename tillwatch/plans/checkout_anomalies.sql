-- Hours collapsing against a monthly baseline of at least 5 (change <= -80%), grouped into runs.
WITH r AS (
    SELECT DISTINCT ON (series_id, day, time) series_id, day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, today, avg_last_month
    FROM checkouts
    WHERE coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h'), false)
      AND NOT coalesce(today < 0 OR yesterday < 0 OR same_day_last_week < 0, false)
), flagged AS (
    SELECT *, CASE WHEN avg_last_month <> 0 THEN 100.0 * (today - avg_last_month) / avg_last_month END AS pct_vs_avg_last_month
    FROM r
), hits AS (
    SELECT *, hour - row_number() OVER (PARTITION BY series_id, day ORDER BY hour) AS grp
    FROM flagged
    WHERE avg_last_month >= 5 AND pct_vs_avg_last_month <= -80
)
SELECT series_id, day, hour, today, avg_last_month, pct_vs_avg_last_month,
       CAST(min(hour) OVER g AS INTEGER) AS run_start, CAST(count(*) OVER g AS INTEGER) AS run_length
FROM hits
WINDOW g AS (PARTITION BY series_id, day, grp)

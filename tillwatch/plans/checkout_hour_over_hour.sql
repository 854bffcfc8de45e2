-- Each reported hour against the hour before it (23h of the previous day for 0h).
WITH r AS (
    SELECT DISTINCT ON (series_id, day, time) series_id, day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, today
    FROM checkouts
    WHERE coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h'), false)
      AND NOT coalesce(today < 0 OR yesterday < 0 OR same_day_last_week < 0, false)
)
SELECT a.series_id, a.day, a.hour, a.today, p.today AS prev_today,
       CASE WHEN p.today <> 0 THEN 100.0 * (a.today - p.today) / p.today END AS pct_vs_prev_hour
FROM r a
LEFT JOIN r p
  ON p.series_id = a.series_id
 AND ((a.hour > 0 AND p.day = a.day AND p.hour = a.hour - 1)
   OR (a.hour = 0 AND p.day = a.day - INTERVAL 1 DAY AND p.hour = 23))

-- Usual sales level and spread per terminal and hour of day over all report days.
WITH r AS (
    SELECT DISTINCT ON (series_id, day, time) series_id, day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, today, avg_last_month
    FROM checkouts
    WHERE coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h'), false)
      AND NOT coalesce(today < 0 OR yesterday < 0 OR same_day_last_week < 0, false)
)
SELECT series_id, hour, count(*) AS days, avg(today) AS mean_today, stddev_samp(today) AS std_today,
       avg(avg_last_month) AS mean_avg_last_month
FROM r
GROUP BY series_id, hour

-- Percentage change of each reported hour against each supplied baseline; null for a 0 or null baseline.
WITH r AS (
    SELECT DISTINCT ON (series_id, day, time) series_id, day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, today,
           yesterday, same_day_last_week, avg_last_week, avg_last_month
    FROM checkouts
    WHERE coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h'), false)
      AND NOT coalesce(today < 0 OR yesterday < 0 OR same_day_last_week < 0, false)
)
SELECT series_id, day, hour, today,
       CASE WHEN yesterday <> 0 THEN 100.0 * (today - yesterday) / yesterday END AS pct_vs_yesterday,
       CASE WHEN same_day_last_week <> 0 THEN 100.0 * (today - same_day_last_week) / same_day_last_week END AS pct_vs_same_day_last_week,
       CASE WHEN avg_last_week <> 0 THEN 100.0 * (today - avg_last_week) / avg_last_week END AS pct_vs_avg_last_week,
       CASE WHEN avg_last_month <> 0 THEN 100.0 * (today - avg_last_month) / avg_last_month END AS pct_vs_avg_last_month
FROM r

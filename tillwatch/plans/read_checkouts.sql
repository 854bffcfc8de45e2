-- Accepted report rows (exact HHh label, no negative count), one per terminal, day and hour.
SELECT DISTINCT ON (series_id, day, time)
       series_id, day, CAST(substr(time, 1, 2) AS INTEGER) AS hour, time, today, yesterday,
       same_day_last_week, avg_last_week, avg_last_month
FROM checkouts
WHERE coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h'), false)
  AND NOT coalesce(today < 0 OR yesterday < 0 OR same_day_last_week < 0, false)

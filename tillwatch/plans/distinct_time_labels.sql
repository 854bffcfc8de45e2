-- Valid minute labels per terminal with the number of distinct days and of rows carrying each.
SELECT series_id, time,
       CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 5, 2) AS INTEGER) AS minute_of_day,
       count(DISTINCT day) AS days, count(*) AS rows
FROM status_counts
WHERE regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]')
GROUP BY series_id, time

-- Every distinct (day, time) pair; bucket, hour and minute of day only for exact HHh MM labels.
WITH pairs AS (
    SELECT DISTINCT day, time,
           coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]'), false) AS valid
    FROM status_counts
)
SELECT day, time, valid,
       CASE WHEN valid THEN (CAST(day AS TIMESTAMP) + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60
                             + CAST(substr(time, 5, 2) AS INTEGER))) AT TIME ZONE 'UTC' END AS bucket,
       CASE WHEN valid THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour,
       CASE WHEN valid THEN CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 5, 2) AS INTEGER) END AS minute_of_day
FROM pairs

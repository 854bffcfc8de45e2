-- Accepted status-count rows: valid minute label and one of the seven statuses; repeats kept.
SELECT series_id,
       (CAST(day AS TIMESTAMP) + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60
                                            + CAST(substr(time, 5, 2) AS INTEGER))) AT TIME ZONE 'UTC' AS bucket,
       CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 5, 2) AS INTEGER) AS minute_of_day,
       status, "count" AS n, source, received_at
FROM status_counts
WHERE coalesce(regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]'), false)
  AND status IN ('approved', 'denied', 'reversed', 'failed', 'processing', 'refunded', 'backend_reversed')

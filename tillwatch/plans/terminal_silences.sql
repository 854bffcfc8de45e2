-- Unbroken silent minutes after an active one, each silent minute weighed by its hour's usual activity.
WITH minutes AS (
    SELECT series_id, epoch(CAST(day AS TIMESTAMP)) // 60
                      + CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 5, 2) AS INTEGER) AS minute,
           coalesce(sum("count") FILTER (WHERE status IN ('approved', 'denied', 'reversed', 'failed', 'processing',
                                                          'refunded', 'backend_reversed')), 0) AS payments
    FROM status_counts
    WHERE regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]')
    GROUP BY ALL
), active AS (
    SELECT series_id, CAST(minute AS BIGINT) AS minute FROM minutes WHERE payments > 0
), spans AS (
    SELECT series_id, max(minute // 1440) - min(minute // 1440) + 1 AS days FROM active GROUP BY series_id
), usual AS (
    SELECT series_id, minute % 1440 // 60 AS hour, count(*) AS active_minutes FROM active GROUP BY ALL
), gaps AS (
    SELECT series_id, minute, lead(minute) OVER (PARTITION BY series_id ORDER BY minute) AS next FROM active
), silent AS (
    SELECT series_id, minute AS after, next,
           unnest(range(minute + 1, coalesce(next, (SELECT CAST(max(minute) AS BIGINT) + 1 FROM minutes)))) AS minute
    FROM gaps
), found AS (
    SELECT silent.series_id, after, next, count(*) AS silent_minutes, coalesce(sum(active_minutes), 0) AS expected
    FROM silent LEFT JOIN usual ON usual.series_id = silent.series_id AND hour = minute % 1440 // 60
    GROUP BY ALL
)
SELECT series_id, to_timestamp((after + 1) * 60) AS silent_from, to_timestamp(next * 60) AS resumed_at, silent_minutes,
       expected / (60.0 * days) AS expected_minutes
FROM found JOIN spans USING (series_id)
WHERE expected >= 8 * 60 * days

-- Hours in which the share of terminals failing far above their own level is itself unusual.
WITH hours AS (
    SELECT series_id,
           (CAST(day AS TIMESTAMP) + to_hours(CAST(substr(time, 1, 2) AS INTEGER))) AT TIME ZONE 'UTC' AS hour_start,
           sum("count") FILTER (WHERE status IN ('approved', 'denied', 'reversed', 'failed', 'processing', 'refunded')) AS total,
           coalesce(sum("count") FILTER (WHERE status IN ('denied', 'failed')), 0) AS failing
    FROM status_counts
    WHERE regexp_full_match(time, '([01][0-9]|2[0-3])h [0-5][0-9]')
    GROUP BY ALL
), rates AS (
    SELECT *, CAST(failing AS DOUBLE) / total AS rate FROM hours WHERE total > 0
), judged AS (
    SELECT *, coalesce(rate >= avg(rate) OVER own + 3 * stddev_samp(rate) OVER own, false)
              AND min(rate) OVER own < max(rate) OVER own AS hit
    FROM rates WINDOW own AS (PARTITION BY series_id)
), per_hour AS (
    SELECT hour_start, count(*) AS terminals, count(*) FILTER (WHERE hit) AS hit_terminals,
           CAST(sum(total) AS BIGINT) AS total, CAST(sum(failing) AS BIGINT) AS failing,
           count(*) FILTER (WHERE hit) / CAST(count(*) AS DOUBLE) AS share
    FROM judged GROUP BY hour_start
)
SELECT hour_start, terminals, hit_terminals, total, failing,
       hit_terminals >= 2
       AND coalesce(share >= (SELECT avg(share) + 3 * stddev_samp(share) FROM per_hour), false)
       AND (SELECT min(share) < max(share) FROM per_hour) AS shared
FROM per_hour

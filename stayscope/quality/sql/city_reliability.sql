WITH attempts AS (
    SELECT *, status IS NOT DISTINCT FROM 'success' AS succeeded,
           row_number() OVER (PARTITION BY city ORDER BY start_time, run_start, source_ord) AS place
    FROM (SELECT DISTINCT * FROM run_log)
), streaks AS (
    SELECT *, place - coalesce(max(place) FILTER (succeeded) OVER (PARTITION BY city ORDER BY place), 0) AS streak
    FROM attempts
)
SELECT city, count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
       max(start_time) FILTER (succeeded) AS last_success, arg_max(streak, place) AS failures_since,
       max(streak) AS longest_failure_streak,
       median((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (succeeded) AS median_seconds
FROM streaks
GROUP BY city

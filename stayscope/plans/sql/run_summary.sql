SELECT run_start, strftime(run_start, '%Y%m%dT%H%M%S') AS run_id,
       round_even((epoch_us(max(run_end)) - epoch_us(run_start)) / 1e6 * 100, 0) / 100 AS duration_seconds,
       count(*) FILTER (status = 'success') AS success_count,
       count(*) FILTER (status = 'failed') AS failure_count,
       count(*) - success_count - failure_count AS unfinished_count,
       coalesce(string_agg(city, '|' ORDER BY source_ord) FILTER (status = 'failed'), '') AS failed_cities
FROM (SELECT DISTINCT * FROM run_log)
GROUP BY run_start

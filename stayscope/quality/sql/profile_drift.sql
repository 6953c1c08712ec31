WITH cells AS (
    SELECT * FROM (
        SELECT city, snapshot_date, COLUMNS(* EXCLUDE (update_id, batch_no, city, snapshot_date, scraped_at))::VARCHAR
        FROM listing_updates
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (city, snapshot_date))))
), rates AS (
    SELECT city, snapshot_date, column_name, count(*) AS row_count,
           count(*) - count(as_text(value)) AS null_count, 100 * null_count / row_count AS null_rate_pct
    FROM cells GROUP BY city, snapshot_date, column_name
)
SELECT *, lag(snapshot_date) OVER timeline AS previous_date,
       lag(null_rate_pct) OVER timeline AS previous_null_rate_pct,
       coalesce(null_rate_pct = 100 AND previous_null_rate_pct < 100, false) AS went_empty
FROM rates
WINDOW timeline AS (PARTITION BY city, column_name ORDER BY snapshot_date)

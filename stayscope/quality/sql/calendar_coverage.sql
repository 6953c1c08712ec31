WITH dates AS (
    SELECT city, listing_id, date, count(*) AS copies, count(DISTINCT (available, price)) AS variants,
           date - lag(date) OVER (PARTITION BY city, listing_id ORDER BY date) - 1 AS gap
    FROM nights WHERE listing_id IS NOT NULL AND date IS NOT NULL
    GROUP BY city, listing_id, date
)
SELECT city, listing_id, min(date) AS first_date, max(date) AS last_date, count(*) AS date_count,
       last_date - first_date + 1 - date_count AS missing_dates, coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (copies > 1) AS repeated_dates, count(*) FILTER (variants > 1) AS conflicting_dates
FROM dates
GROUP BY city, listing_id

WITH dates AS (
    SELECT city, listing_id, date, min(price) FILTER (price > 0) AS price,
           (date - lag(date) OVER (PARTITION BY city, listing_id ORDER BY date)) IS DISTINCT FROM 1 AS begins
    FROM nights WHERE listing_id IS NOT NULL AND date IS NOT NULL AND NOT available
    GROUP BY city, listing_id, date
)
SELECT city, listing_id, min(date) AS start_date, max(date) AS end_date, count(*) AS nights, sum(price) AS revenue
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY city, listing_id ORDER BY date) AS stretch FROM dates)
GROUP BY city, listing_id, stretch

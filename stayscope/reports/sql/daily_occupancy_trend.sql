WITH days AS (
    SELECT city, date, count(*) AS total_nights, count(*) FILTER (NOT available) AS booked_nights
    FROM nights WHERE date IS NOT NULL GROUP BY ALL
)
SELECT d.*, 100 * d.booked_nights / d.total_nights AS occupancy_rate_pct,
       100 * sum(e.booked_nights) / sum(e.total_nights) AS trailing_rate_pct
FROM days d JOIN days e ON e.city = d.city AND d.date - e.date BETWEEN 0 AND 6
GROUP BY ALL

WITH rated AS (
    SELECT *, round_even(price / CASE bedrooms WHEN 0 THEN 1 ELSE bedrooms END * 100, 0) / 100 AS rate
    FROM homes WHERE room_type IS NOT NULL AND bedrooms IS NOT NULL
)
SELECT city, neighbourhood, room_type, count(*) AS listing_count, quantile_cont(rate, 0.25) AS p25,
       quantile_cont(rate, 0.5) AS median, quantile_cont(rate, 0.75) AS p75
FROM rated
GROUP BY ALL

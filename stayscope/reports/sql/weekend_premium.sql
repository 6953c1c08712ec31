WITH ratios AS (
    SELECT h.city, room_type,
           avg(n.price) FILTER (isodow(date) IN (5, 6)) / avg(n.price) FILTER (isodow(date) NOT IN (5, 6)) AS ratio
    FROM homes h JOIN nights n ON n.city = h.city AND listing_id = id
    WHERE n.price > 0
    GROUP BY h.city, room_type, id
)
SELECT city, room_type, count(*) AS listing_count, avg(ratio) AS mean_ratio, median(ratio) AS median_ratio
FROM ratios WHERE ratio IS NOT NULL
GROUP BY ALL

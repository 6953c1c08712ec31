WITH dates AS (
    SELECT city, listing_id, date, bool_and(available) AS is_open
    FROM nights WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
    GROUP BY ALL
), bounded AS (
    SELECT *,
           max(date) FILTER (NOT is_open) OVER (PARTITION BY city, listing_id ORDER BY date) AS booked_before,
           min(date) FILTER (NOT is_open) OVER (PARTITION BY city, listing_id ORDER BY date DESC) AS booked_after
    FROM dates
), rules AS (
    SELECT h.city, h.id AS listing_id, h.price, as_number(minimum_nights) AS minimum_stay
    FROM homes h JOIN raw_listings USING (row_ord)
)
SELECT city, listing_id, min(date) AS start_date, max(date) AS end_date, count(*) AS nights, minimum_stay,
       count(*) * price AS listed_value
FROM bounded JOIN rules USING (city, listing_id)
WHERE is_open
GROUP BY city, listing_id, booked_before, booked_after, minimum_stay, price
HAVING count(*) = booked_after - booked_before - 1 AND count(*) < minimum_stay

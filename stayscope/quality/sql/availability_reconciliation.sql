WITH dates AS (
    SELECT city, listing_id AS id, date, bool_and(available) AS is_open
    FROM nights JOIN city_sources USING (city)
    WHERE available IS NOT NULL AND date BETWEEN snapshot_date AND snapshot_date + 29
    GROUP BY ALL
), claims AS (
    SELECT h.city, h.id, as_number(availability_30) AS claimed_open FROM homes h JOIN raw_listings USING (row_ord)
)
SELECT city, id, claimed_open, count(*) FILTER (is_open) AS found_open, 30 - count(date) AS unknown_nights,
       if(count(date) > 0, coalesce(claimed_open BETWEEN found_open AND found_open + unknown_nights, false), NULL)
           AS agrees
FROM claims LEFT JOIN dates USING (city, id)
GROUP BY city, id, claimed_open

SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY round(avg(price), 6) DESC, neighbourhood NULLS LAST))::INT
           AS position,
       neighbourhood, count(DISTINCT id) AS listing_count, count(*) AS night_count, avg(price) AS avg_price
FROM listing_nights
GROUP BY city, neighbourhood
HAVING count(price) > 0
QUALIFY position <= 10

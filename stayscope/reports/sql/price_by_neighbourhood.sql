SELECT neighbourhood, count(*) AS listing_count, round(avg(bedrooms), 2) AS avg_bedrooms,
       round(avg(price), 2) AS avg_price
FROM listing_nights
GROUP BY neighbourhood
ORDER BY avg_price DESC NULLS LAST, neighbourhood NULLS LAST
LIMIT 10

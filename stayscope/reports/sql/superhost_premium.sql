WITH sides AS (
    SELECT city, neighbourhood, room_type, bedrooms, is_superhost, count(*) AS listings, avg(price) AS price
    FROM homes GROUP BY ALL
)
SELECT city, count(*) AS cell_count, sum(s.listings)::BIGINT AS superhost_listings,
       sum(o.listings)::BIGINT AS other_listings, sum(s.listings * s.price / o.price) / sum(s.listings) AS price_ratio
FROM sides s JOIN sides o USING (city, neighbourhood, room_type, bedrooms)
WHERE s.is_superhost AND NOT o.is_superhost
GROUP BY city

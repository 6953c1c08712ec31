WITH comparables AS (
    SELECT *, row_number() OVER (PARTITION BY city, id ORDER BY round(metres * 1000), other_id) AS nearness
    FROM distances WHERE same_type AND id <> other_id AND metres <= 1000
    QUALIFY nearness <= 5
)
SELECT city, id, room_type, price, count(other_id)::INT AS comparable_count,
       arg_min(other_id, nearness) AS nearest_id, avg(other_price) AS comparable_price
FROM located LEFT JOIN comparables USING (city, id)
GROUP BY ALL

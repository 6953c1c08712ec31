WITH chosen AS (
    SELECT s.city FROM city_sources s LEFT JOIN priced p ON p.city = s.city
    GROUP BY s.city, s.source_ord ORDER BY count(row_ord) DESC, s.source_ord LIMIT 1
), listings AS (
    SELECT * FROM priced SEMI JOIN chosen USING (city)
), hosts AS (
    SELECT host_id, is_superhost FROM listings QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY row_ord) = 1
), pairs AS (
    SELECT l.city, id, host_id, neighbourhood, room_type, bedrooms, n.price, available
    FROM listings l JOIN nights n ON n.city = l.city AND n.listing_id = l.id
), lines AS (
    SELECT 'price_by_neighbourhood' AS report, city, neighbourhood AS label, count(*) AS row_count,
           round(avg(bedrooms), 2) AS avg_bedrooms, round(avg(price), 2) AS avg_price,
           NULL::DOUBLE AS occupancy_rate_pct, avg_price AS ranked_by
    FROM pairs GROUP BY city, neighbourhood
    UNION ALL
    SELECT 'superhost_prices', city, is_superhost::VARCHAR, count(DISTINCT id), NULL, round(avg(price), 2),
           NULL, is_superhost::INT
    FROM pairs JOIN hosts USING (host_id) GROUP BY city, is_superhost
    UNION ALL
    SELECT 'occupancy_by_room_type', city, room_type, count(*), NULL, NULL,
           round(100 * count(*) FILTER (NOT available) / count(*), 2) AS rate, rate
    FROM pairs GROUP BY city, room_type
)
SELECT report,
       (row_number() OVER (PARTITION BY report ORDER BY ranked_by DESC NULLS LAST, label NULLS LAST))::INT
           AS position,
       city, label, row_count, avg_bedrooms, avg_price, occupancy_rate_pct
FROM lines
QUALIFY position <= 10

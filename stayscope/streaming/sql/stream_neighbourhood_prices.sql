WITH listings AS (
    SELECT city, snapshot_date, id AS listing_id, as_text(neighbourhood_cleansed) AS neighbourhood
    FROM offer_updates WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY city, snapshot_date, id ORDER BY batch_no, update_id) = 1
)
SELECT city, snapshot_date, neighbourhood, count(DISTINCT listing_id) AS listing_count,
       count(*) AS night_count, avg(price) AS avg_price
FROM listings JOIN night_updates USING (city, snapshot_date, listing_id)
GROUP BY ALL

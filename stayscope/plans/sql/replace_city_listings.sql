WITH newest AS (
    SELECT * FROM offer_updates
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city)
        AND (id IS NULL OR update_id = max(update_id) OVER (PARTITION BY city, snapshot_date, id))
)
SELECT city, id, name, room_type, price, snapshot_date FROM newest WHERE price > 0
UNION ALL
SELECT city, id, name, room_type, price, NULL FROM priced ANTI JOIN listing_updates USING (city)

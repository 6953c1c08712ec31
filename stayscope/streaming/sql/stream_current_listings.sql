SELECT id, update_id, scraped_at, city, host_id, name, room_type, price
FROM offer_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, update_id DESC) = 1 AND price > 0

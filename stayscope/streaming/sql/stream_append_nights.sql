SELECT update_id, batch_no, city, listing_id, date, available, price
FROM night_updates
QUALIFY listing_id IS NULL OR date IS NULL OR batch_no = min(batch_no) OVER (PARTITION BY listing_id, date)

SELECT *, NULL::BIGINT AS update_id FROM fact_availability ANTI JOIN night_updates USING (listing_id, date)
UNION ALL
SELECT listing_id, date, available, price, city, update_id
FROM night_updates
WHERE listing_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC, update_id DESC) = 1

SELECT *, NULL::INT AS batch_no FROM fact_availability
UNION ALL
SELECT listing_id, date, available, price, city, batch_no
FROM night_updates ANTI JOIN fact_availability USING (listing_id, date)
QUALIFY listing_id IS NULL OR date IS NULL OR batch_no = min(batch_no) OVER (PARTITION BY listing_id, date)

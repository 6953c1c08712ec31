SELECT batch_no, city, snapshot_date, count(*) AS row_count, count(*) FILTER (NOT available) AS booked_rows,
       count(*) FILTER (listing_id IS NULL OR date IS NULL) AS null_key_rows, sum(price) AS price_sum
FROM night_updates
GROUP BY ALL

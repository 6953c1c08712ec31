WITH accepted AS (
    SELECT * FROM offer_updates this
    WHERE id IS NOT NULL AND price > 0 AND NOT EXISTS (
        SELECT 1 FROM offer_updates earlier
        WHERE earlier.id = this.id AND earlier.price > 0 AND earlier.scraped_at >= this.scraped_at
          AND (earlier.batch_no, earlier.update_id) < (this.batch_no, this.update_id))
)
SELECT update_id, id, city, scraped_at,
       lag(price) OVER (PARTITION BY id ORDER BY batch_no, update_id) AS old_price, price AS new_price
FROM accepted
QUALIFY old_price <> new_price

WITH observations AS (
    SELECT * FROM night_updates WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY city, listing_id, date, snapshot_date)
)
SELECT later.city, later.snapshot_date, floor((later.date - later.snapshot_date) / 7)::INT AS weeks_ahead,
       count(*) AS compared_nights, count(*) FILTER (earlier.available) AS open_before,
       count(*) FILTER (earlier.available AND NOT later.available) AS newly_booked,
       count(*) FILTER (later.available AND NOT earlier.available) AS released,
       newly_booked / nullif(open_before, 0) AS pickup_rate
FROM observations later ASOF JOIN observations earlier
  ON later.city = earlier.city AND later.listing_id = earlier.listing_id AND later.date = earlier.date
 AND later.snapshot_date > earlier.snapshot_date
GROUP BY later.city, later.snapshot_date, weeks_ahead

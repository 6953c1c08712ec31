SELECT city, date_trunc('hour', scraped_at) AS hour_start, count(*) AS row_count,
       count(*) - count(listing_id) AS null_ids, count(*) - count(date) AS bad_dates,
       count(*) - count(available) AS bad_flags, count(*) - count(*) FILTER (price > 0) AS bad_prices
FROM night_updates
GROUP BY ALL

WITH records AS (
    SELECT city, list_transform(
        [listing_id::VARCHAR, date, available, price, adjusted_price, minimum_nights, maximum_nights],
        lambda field: as_text(field)) AS fields
    FROM raw_calendar
), shape AS (
    SELECT city, count(*) AS row_count, count(*) - count(DISTINCT fields) AS duplicate_count
    FROM records GROUP BY city
), cells AS (
    SELECT city, unnest(fields) AS value,
           unnest(['listing_id', 'date', 'available', 'price', 'adjusted_price', 'minimum_nights',
                   'maximum_nights']) AS column_name
    FROM records
)
SELECT city, column_name, row_count, duplicate_count,
       round_even((row_count - count(value)) / row_count * 100 * 100, 0) / 100 AS null_rate_pct,
       CASE WHEN count(number) = count(value) THEN 'numeric'
            WHEN count(*) FILTER (lower(value) IN ('true', 'false')) = row_count THEN 'boolean'
            ELSE 'text' END AS kind,
       CASE kind WHEN 'numeric' THEN min(number) END AS min_value,
       CASE kind WHEN 'numeric' THEN max(number) END AS max_value,
       CASE kind WHEN 'numeric' THEN avg(number) END AS mean_value,
       CASE WHEN count(whole) = count(value) THEN min(whole) END AS min_whole,
       CASE WHEN count(whole) = count(value) THEN max(whole) END AS max_whole
FROM (SELECT *, as_number(value) AS number, as_integer(value) AS whole FROM cells) JOIN shape USING (city)
GROUP BY city, column_name, row_count, duplicate_count
